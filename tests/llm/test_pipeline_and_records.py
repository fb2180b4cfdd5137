"""The whole corpus pipeline on a few made-up documents, and token records spread over several files."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from moodscope.llm import token_records
from moodscope.llm.tokenizing import tokenizer_path
from moodscope.session import work_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(3)

    def prose(*extra):
        words = [f"{rng.choice('bdfglmnprst')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.randrange(40)}" for _ in range(150)]
        return " ".join([*words[:70], *extra, *words[70:]])

    insults = ["you", "are", "worthless", "scum", "and", "idiots"] * 4  # made up for the test
    texts = {k: prose() for k in range(60)} | {k: prose(*insults) for k in range(100, 160)}
    labels = [(k, 1, int(k >= 100)) for k in texts]
    item = " ".join(f"question{k}" for k in range(40))
    texts |= {200: prose(*insults), 201: texts[5], 202: prose(item), 203: prose("write", "to", "jane.doe@mail.example.com"), 204: None}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert (5 in found) != (201 in found)
    assert set(found) - {5, 201} == {*range(60), 203, 204} - {5}
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for k, row in found.items():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        expected = (texts[k] or "").replace("jane.doe@mail.example.com", "<EMAIL>")
        assert ids == tokenizer.encode(expected, add_special_tokens=False).ids and row.n_tokens == len(ids), k


def test_places_of_records_count_on_across_files(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "two", "Straße", "x1"], k=rng.randint(0, 30))) for _ in range(400)]
    path, folder = tokenizer_path("byte_bpe_50k.json"), work_dir(spark, "records")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would end up in one file
    try:
        index = token_records.write_records(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), folder, path)
        assert index.select("file").distinct().count() > 3
        rows = token_records.read_records(index, folder).join(token_records.part_starts(index), "part")
        got = rows.select("doc_id", F.col("part_start") + F.col("start_in_part"), "n_tokens", F.crc32("ids")).orderBy("doc_id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, token_records.END_ID] for t in texts]
    starts = [0, *itertools.accumulate(map(len, ids))]
    assert [tuple(r) for r in got] == [(k, starts[k], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)]
