"""Jobs: each takes a SparkSession and the folder of raw tables (plus its own
parameters, all with defaults) and returns a DataFrame. Jobs whose purpose is
to write a file or a table do so under the session's shared checkpoint folder
and return what was written, read back."""
