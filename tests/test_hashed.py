import math

from tables import write_tables

from staylens.plans import keywords as K


def test_hashed_vectors_carry_log_idf_weights(spark, tmp_path):
    folder = write_tables(
        str(tmp_path / "t"),
        listings=[(1, "n", "a a b", "C", "Private room", "$1", "1", "1", "{}"),
                  (2, "n", "b", "C", "Private room", "$1", "1", "1", "{}"),
                  (3, "n", "c", "C", "Private room", "$1", "1", "1", "{}")],
    )
    (first,) = K.hashed_tf_idf_vectors(spark, folder).where("listing_id = 1").collect()
    assert sorted(first["features"].values) == sorted([2 * math.log(4 / 2), math.log(4 / 3)])
    weights = {r["term"]: r["weight"] for r in K.log_idf_term_weights(spark, folder).where("listing_id = 1").collect()}
    assert sorted(weights.values()) == sorted(first["features"].values)


def test_hashed_vectors_equal_brute_force_on_real_listings(spark):
    from collections import Counter

    from compare import data_dir
    from pyspark.ml.feature import HashingTF

    folder = data_dir("sf0.001")
    hasher = HashingTF(numFeatures=K.HASH_FEATURES)
    tokens = {r["listing_id"]: r["tokens"] for r in K.document_tokens(spark, folder).collect()}
    buckets = {i: Counter(hasher.indexOf(t) for t in toks) for i, toks in tokens.items()}
    df = Counter(b for counts in buckets.values() for b in counts)
    n = len(tokens)
    got = {r["listing_id"]: r["features"] for r in K.hashed_tf_idf_vectors(spark, folder).collect()}
    assert set(got) == set(tokens)
    plain = {r["listing_id"]: dict(zip(r["indices"], r["values"])) for r in K.hashed_tf_idf_vectors(spark, folder).collect()}
    for listing, counts in buckets.items():
        vector = dict(zip(got[listing].indices.tolist(), got[listing].values.tolist()))
        assert plain[listing] == vector
        assert set(vector) == set(counts)
        for bucket, count in counts.items():
            assert math.isclose(vector[bucket], count * math.log((n + 1) / (df[bucket] + 1)), rel_tol=1e-12, abs_tol=1e-15)
