from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
import regex

from flowprofile.llm import contamination, jobs
from flowprofile.llm.contamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_text,
    load_documents,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\pL\pM\pN]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_contamination(
    docs: list[Doc], items: list[Doc], threshold: float
) -> list[tuple]:
    doc_sets, item_sets = (
        [(i, shingle_set(text)) for i, text in rows] for rows in (docs, items)
    )
    pairs = [
        (d, i, len(item_set), len(item_set & doc_set))
        for d, doc_set in doc_sets
        for i, item_set in item_sets
        if item_set
    ]
    return [
        (*pair, pair[3] / pair[2]) for pair in pairs if pair[3] / pair[2] >= threshold
    ]


def create_benchmark_df(spark, items: list[Doc]):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_job_flags_match_brute_force(spark, small):
    docs = load_documents(small)
    items = collect_rows(pq.read_table(f"{small}/benchmark.parquet"))
    contaminated_ids = {
        match[0] for match in brute_force_contamination(docs, items, 0.8)
    }
    flags_df = jobs.benchmark_contamination(spark, small).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_same_rows(
        collect_rows(flags_df),
        [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs],
    )


@pytest.mark.parametrize("threshold, page_shingles", [(0.8, 4_000_000), (0.5, 900)])
def test_detects_verbatim_edited_and_split_items_of_varying_length(
    spark, monkeypatch, threshold, page_shingles
):
    monkeypatch.setattr(contamination, "PAGE_SHINGLES", page_shingles)
    items = [
        (size, generate_text(size, size))
        for size in (2, 5, 6, 9, 13, 20, 36, 67, 68, 150, 700)
    ]
    rng, docs = random.Random(0), []
    for doc_id in range(150):
        words = replace_random_words(
            rng.choice(items)[1], doc_id, rng.randint(0, 2)
        ).split()
        split_at = rng.randrange(len(words))
        filler = generate_text(-doc_id - 1000, rng.choice([0, 0, 400]))
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id + 2000, rng.randint(0, 3000)),
                        *words[:split_at],
                        filler,
                        *words[split_at:],
                    ]
                ),
            )
        )
    docs += [
        (200, "“" + items[5][1].upper().replace(" ", ",\n") + "”"),
        (201, items[0][1]),
        *edge_case_documents(),
    ]
    items += [items[3], (None, generate_text(9009, 30)), (1000, None), (1001, " ?! ")]
    matches_df = find_contamination(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, items),
        ContainmentConfig(threshold),
    )
    assert_same_rows(
        collect_rows(matches_df), brute_force_contamination(docs, items, threshold)
    )

    doc_containments = [
        (
            doc[0],
            [match[4] for match in brute_force_contamination([doc], items, threshold)],
        )
        for doc in docs
    ]
    flags_df = flag_contaminated(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, items),
        ContainmentConfig(threshold),
    )
    assert_same_rows(
        collect_rows(flags_df),
        [
            (doc_id, bool(scores), len(scores), max(scores, default=0.0))
            for doc_id, scores in doc_containments
        ],
    )


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    item_text = generate_text(1, 20)
    clean_text = generate_text(2, 60)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"{clean_text} {item_text}"),
            (1, clean_text),
            (None, item_text),
            (None, clean_text),
            (2, None),
        ],
    )
    benchmark_df = create_benchmark_df(
        spark, [(7, item_text), (7, item_text), (None, item_text)]
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs_df, benchmark_df)),
        [row for row in collect_rows(docs_df) if item_text not in str(row[1])],
    )
    expected_flags = [
        (1, True, 3, 1.0),
        (None, True, 3, 1.0),
        *((doc_id, False, 0, 0.0) for doc_id in (1, None, 2)),
    ]
    assert_same_rows(
        collect_rows(flag_contaminated(docs_df, benchmark_df)), expected_flags
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c d e f")]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "a b c d e f")]),
        ).collect()
        == []
    )
