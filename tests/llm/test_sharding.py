from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from flowprofile.llm import jobs
from flowprofile.llm.sharding import find_splitters, shard_documents, write_shards
from flowprofile.runtime import create_local_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    generate_text,
    load_documents,
)


def assert_balanced_and_gapless(
    rows: list, num_shards: int, tolerance: float = 0.01
) -> None:
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * mean_shard_size, *(row.size for row in rows))
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_deviation
        )


def test_job_lists_every_document_in_balanced_shards(spark, small):
    manifest = jobs.shard_manifest(spark, small).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in load_documents(small)
    ]
    assert_same_rows(
        [row[:4] for row in manifest],
        [(i, len(b) + 1, zlib.crc32(b), "bytes") for i, b in encoded_docs],
    )
    assert_balanced_and_gapless(manifest, 8)


def test_duplicate_texts_are_colocated_unless_they_exceed_shard_size(spark):
    texts = [generate_text(i, 8) for i in range(9000)] + [generate_text(-1, 8)] * 6000
    texts += [
        generate_text(-num_copies, 8)
        for num_copies in (2, 9, 40, 300, 1500)
        for _ in range(num_copies)
    ]
    rows = shard_documents(
        create_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    ).collect()
    assert_balanced_and_gapless(rows, 8)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        Counter(texts).most_common(1)[0][0]
    ]


def test_shards_are_balanced_with_duplicate_rows(spark):
    docs = (
        [(i, generate_text(i, 8)) for i in range(900)]
        + [(7, generate_text(7, 8))] * 900
        + [(None, generate_text(-1, 8))] * 900
    )
    docs += [(8, generate_text(8, 8))] * 100
    rows = shard_documents(create_documents_df(spark, docs)).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], docs)
    assert_balanced_and_gapless(rows, 8)
    assert len({row.shard for row in rows if row.doc_id == 8}) == 1
    assert_same_rows(
        shard_documents(create_documents_df(spark, docs[::-1], partitions=7)).collect(),
        rows,
    )


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_are_sharded_independently_of_input_partitioning(spark, shards):
    docs = edge_case_documents() + [(i, generate_text(i, 3000)) for i in range(20)]
    rows = shard_documents(create_documents_df(spark, docs), shards).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.key) for row in rows],
        [(*doc, "extra") for doc in docs],
    )
    assert_balanced_and_gapless(rows, shards)
    assert_same_rows(
        shard_documents(
            create_documents_df(spark, docs[::-1], partitions=7), shards
        ).collect(),
        rows,
    )


def test_splitters_are_exact_with_zero_tolerance(spark):
    rng = random.Random(0)
    rows = [(2**40 + key, rng.randint(1, 9)) for key in rng.sample(range(70_000), 500)]
    targets = [
        0,
        *(
            sum(size for _, size in sorted(rows)[:count])
            for count in (1, 123, 499, 500)
        ),
    ]
    splitters = find_splitters(
        create_local_df(spark, rows, "key long, size long"), targets, slack=0
    )
    assert [
        sum(size for key, size in rows if key < splitter) for splitter in splitters
    ] == targets


def test_documents_are_shuffled_once_and_written_partitioned_by_shard(
    spark, small, tmp_path, capsys
):
    sharded_df = shard_documents(jobs.read_documents(spark, small))
    sharded_df.explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:doc|text)#", plan)) == 1
    assert not re.search("Python|Pandas|Arrow", plan)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(sharded_df.where("shard = 3").drop("shard")),
    )


def test_empty_table(spark):
    assert shard_documents(create_documents_df(spark, [])).collect() == []
