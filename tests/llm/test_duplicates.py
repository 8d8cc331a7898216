"""Near-duplicate documents, repeated passages and benchmark passages against brute force."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from llm.rows import SCHEMA, no_documents, odd_documents, prose, words

from staylens.llm import decontamination, near_duplicates, repeated_passages
from staylens.llm.components import connected_components
from staylens.llm.words import mix


def _changed(text, *places):
    parts = text.split(" ")
    for place in places:
        parts[place] = "changed"
    return " ".join(parts)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (102, 101), (7, 7), (500, 500), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 1 for i in range(1, 41)} | {100: 100, 101: 100, 102: 100, 500: 500}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_signatures_estimate_probability_jaccard():
    shingles = mix(np.arange(1, 121, dtype=np.uint64))
    one, other = shingles[:100], shingles[20:]
    weights = np.where(np.arange(120) < 60, 1.0, 3.0)
    signed = near_duplicates.signatures(
        np.concatenate([one, other]), np.repeat([0, 1], 100), np.concatenate([weights[:100], weights[20:]]), 2, places=4096
    )
    a, b = np.where(np.arange(120) < 100, weights, 0), np.where(np.arange(120) >= 20, weights, 0)
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(20, 100))
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.04


def test_a_line_repeated_in_one_text_alone_hides_no_link():
    for seed in range(100, 160):
        base, line = prose(seed, 84), prose(seed + 1000, 14)
        signed = near_duplicates.sign_texts(pa.array([base, " ".join([base, *[line] * 100])])).to_pylist()
        one, other = (set(s["shingles"]) for s in signed)
        assert len(one & other) >= 0.8 * len(one | other)
        assert set(signed[0]["bands"]) & set(signed[1]["bands"]), seed


def test_near_duplicate_classes_equal_brute_force(spark):
    base = prose(1, 300)
    texts = [base, base, _changed(base, 50), _changed(base, 50, 100), _changed(base, 5, 50, 100, 150), prose(2, 300), "four words are enough", "Four words: are enough"]
    texts += [_changed(prose(3, 80), i) for i in range(10, 70, 3)] + [_changed(prose(4, 100), *range(0, 100, 7))]
    found = near_duplicates.near_duplicate_classes(odd_documents(spark, *texts)).collect()
    documents = [*texts, None, "", "   \n", texts[0]]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in documents]
    label = list(range(len(documents)))
    for i, j in combinations(range(len(documents)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    assert len(found) == len(documents) + 1 and found[0]["row"] == "kept"
    assert {r.doc_id: r.duplicates.class_id for r in found} == dict(enumerate(label))
    kept = near_duplicates.keep_one_of_each(odd_documents(spark, *texts))
    assert {r.doc_id for r in kept.collect()} == set(label)
    assert near_duplicates.near_duplicate_classes(no_documents(spark)).count() == 0


def test_repeated_passages(spark):
    passage = prose(10, 50)
    nearly = _changed(prose(11, 120), 60)
    texts = [
        f"{prose(20, 33)} {passage} {prose(21, 70)}",
        f"{prose(22, 5)}\n{passage}",
        f"{passage}. {prose(23, 41)}",
        prose(11, 120),
        f"{prose(24, 9)} {nearly}",
        prose(25, 400),
        prose(10, 30) + " " + prose(26, 60),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*texts, None, "", "short"])], SCHEMA)
    found = repeated_passages.find_repeated_passages(docs).collect()
    clusters = defaultdict(set)
    for row in found:
        assert row.removed == (row.doc_id != row.cluster) and row.end - row.start >= 36
        clusters[row.cluster].add(row.doc_id)
    assert clusters[0] == {0, 1, 2} and clusters[3] == {3, 4}
    assert {r.doc_id for r in found} == {0, 1, 2, 3, 4}
    assert repeated_passages.find_repeated_passages(no_documents(spark)).count() == 0


def test_every_copy_of_a_passage_is_found(spark):
    passage, line = prose(50, 50), prose(51, 36)
    start = " ".join(passage.split(" ")[:20])
    texts = [
        f"{prose(52, 40)} {passage} {prose(53, 40)} {passage} {prose(54, 40)}",
        f"{start} {prose(55, 50)} {start} {prose(56, 40)} {passage} {prose(57, 9)}",
        " ".join(f"{line} {prose(60 + i, 7)}" for i in range(5)) + f" {passage}",
        f"{prose(58, 60)} {' '.join(passage.split(' ')[20:])} {prose(59, 60)} {passage}",
    ]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    covered = defaultdict(set)
    for row in repeated_passages.find_repeated_passages(docs).collect():
        covered[row.doc_id] |= set(range(row.start, row.end))
    width, holders = 45, defaultdict(set)
    for i, text in enumerate(texts):
        own = words(text)
        for at in range(len(own) - width + 1):
            holders[tuple(own[at : at + width])].add((i, at))
    shared = [place for places in holders.values() if len({i for i, _ in places}) > 1 for place in places]
    assert len(shared) == 5 * 6
    for i, at in shared:
        assert len(covered[i] & set(range(at, at + width))) >= 33, (i, at)


def test_versions_of_a_passage_that_have_copies_are_one_cluster(spark):
    body = prose(80, 36).split(" ")
    versions = [" ".join(body), " ".join(["other", *body[1:]]), " ".join([*body[:-2], "another", "end"])]
    docs = spark.createDataFrame([(i, versions[i // 2], "en", "s") for i in range(6)], SCHEMA)
    found = repeated_passages.find_repeated_passages(docs).collect()
    assert {(r.doc_id, r.cluster, r.removed) for r in found} == {(i, 0, i > 0) for i in range(6)}


def test_near_equal_lines_equal_brute_force(spark):
    texts = []
    for seed in range(40):
        line = prose(200 + seed, 60 + seed)
        texts += [f"{prose(300 + seed, 8)}\n{line}", f"{_changed(line, *range(20, 20 + 9 * (seed % 4), 9))}\n{prose(400 + seed, 50)}"]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*texts, None, ""])], SCHEMA)
    found = {(r.doc_id, r.cluster, r.start, r.end) for r in repeated_passages.find_repeated_passages(docs).collect()}
    wanted = set()
    for i in range(0, len(texts), 2):
        one, other = words(texts[i].split("\n")[1]), words(texts[i + 1].split("\n")[0])
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (one, other))
        if len(a & b) >= 0.8 * len(a | b):
            wanted |= {(i, i, 8, 8 + len(one)), (i + 1, i, 0, len(other))}
    whole = {row for row in found if row[3] - row[2] >= 60}
    assert len(wanted) > 40 and len(whole & wanted) >= 0.9 * len(wanted)
    assert not {row for row in whole - wanted if row[0] != row[1] and row[2] == 0 and row[3] >= 60 + row[0] // 2}


def test_contamination_equals_brute_force(spark):
    item = prose(30, 25)
    items = [(1, item), (10, _changed(item, 3)), (2, "Tiny item"), (3, None), (4, ""), (5, prose(31, 10)), (5, prose(32, 12))]
    part = " ".join(item.split(" ")[5:18])
    texts = [f"{prose(40, 50)} {part} {part}, {prose(31, 10)}", part, "a tiny, ITEM", _changed(part, 6), prose(41, 200), prose(31, 10)[:-2], item]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(name))
    found = decontamination.find_contamination(odd_documents(spark, *texts), benchmark).collect()
    assert len(found) == len(texts) + 5 and found[0]["row"] == "kept"
    documents = [*texts, None, "", "   \n", texts[0]]
    for row in found:
        own, hit, names = words(documents[row.doc_id]), set(), set()
        for window, holders in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= holders
        assert (row.contamination.n_words, row.contamination.n_hit, row.contamination["items"]) == (len(own), len(hit), sorted(names))
    clean = decontamination.remove_contaminated(odd_documents(spark, *texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {3, 4, 5, 7, 8, 9}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(odd_documents(spark, *texts), nothing).count() == len(texts) + 5
    assert decontamination.find_contamination(no_documents(spark), benchmark).count() == 0
