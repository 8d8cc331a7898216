"""How the keywords of all listings are dealt out to tasks."""

from pyspark.sql import functions as F

from staylens.plans import keywords


def test_more_listings_are_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(keywords, "LISTINGS_PER_TASK", 2, raising=False)
    docs = spark.createDataFrame([(i, f"home home w{i}") for i in range(60)], "listing_id long, description string")
    found = keywords.listing_keywords_for(docs, docs, F.lit(60), 5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [listing_id") == 2 and plan.count("], 30") == 2
    rows = {(r.listing_id, r["rank"]): (r.term, r.score) for r in found.collect()}
    # two distinct terms: "home" twice in each of 60 listings, the other once in one
    assert rows == {(i, rank): row for i in range(60) for rank, row in ((1, (f"w{i}", 30.0)), (2, ("home", 1.0)))}
