import random
from itertools import combinations

from corpusflow.llm import set_join
from corpusflow.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_classes,
    word_shingles,
)
from corpusflow.llm.queries import shingle_classes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    connected_component_ids,
    check_and_drop_passthrough,
    prose,
)
from tests.support import assert_same_rows, pick_columns


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[dict]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = connected_component_ids([doc_id for doc_id, _ in rows], edges)
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "set_size": len(shingles),
            "component_id": component,
        }
        for (doc_id, text), shingles, component in zip(rows, shingle_sets, components)
    ]


def test_transitive_matches_borderline_pairs_and_edge_cases(spark):
    rng = random.Random(2)
    texts = [prose(rng, 120)]
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    words = prose(rng, 104).split()
    other_words = prose(rng, 104).split()
    long_text = prose(rng, 60_000)
    texts += [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "Two WORDS",
        "two\twords\n",
        "two",
        "É a",
        "é a",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[3])]
    result = check_and_drop_passthrough(near_duplicate_classes(documents(spark, rows)))
    assert_same_rows(result, brute_force(rows, 5, 80))
    component_by_doc = {row["doc_id"]: row["component_id"] for row in result}
    assert [component_by_doc[doc_id] for doc_id in (12, 14, 16, 18, 20, 23)] == [
        0,
        13,
        16,
        17,
        19,
        23,
    ]


def test_finds_pairs_missed_by_pivot_comparisons(spark):
    rng = random.Random(3)
    vocabulary = prose(rng, 22).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 10)))) for n in range(300)
    ]
    result = near_duplicate_classes(
        documents(spark, rows), word_shingles(1), threshold=0.6
    )
    assert_same_rows(check_and_drop_passthrough(result), brute_force(rows, 1, 60))


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts, original_merge = [], set_join._merge

    def merge_spy(members, pairs, *args):
        pair_counts.append(pairs.count())
        return original_merge(members, pairs, *args)

    monkeypatch.setattr(set_join, "_merge", merge_spy)
    rng = random.Random(4)
    original = prose(rng, 200)
    cluster = [(n + 10, replace_random_words(rng, original, 2)) for n in range(1500)]
    rows = [*cluster, cluster[0], (5, prose(rng, 50)), *EDGE_CASE_ROWS]
    deduplicated = check_and_drop_passthrough(
        drop_near_duplicates(documents(spark, rows))
    )
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        -5,
        -4,
        -4,
        -3,
        -2,
        0,
        5,
        10,
    ]
    assert sum(pair_counts) <= 4 * len(cluster)


def test_texts_sharing_only_a_template_skip_candidate_join(spark, monkeypatch):
    monkeypatch.delattr(set_join, "_candidates")
    rng = random.Random(5)
    template = prose(rng, 89)
    rows = [(n, f"{template} {n} {prose(rng, 14)}") for n in range(2000)]
    actual = check_and_drop_passthrough(near_duplicate_classes(documents(spark, rows)))
    assert all(row["component_id"] == row["doc_id"] for row in actual)


def test_empty_table(spark):
    assert (
        check_and_drop_passthrough(near_duplicate_classes(documents(spark, []))) == []
    )


def test_shingle_classes_on_sample_data(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample.rows("documents")]
    expected = [
        {**pick_columns(row, "doc_id component_id"), "n_shingles": row["set_size"]}
        for row in brute_force(rows, 4, 85)
    ]
    assert_same_rows(shingle_classes(spark, sample.dir), expected)
