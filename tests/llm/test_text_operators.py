"""Operators on documents, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from moodscope.llm import credentials, decontaminate, fuzzy_dedup, labelled, personal_data, quality, sharding, token_records, toxicity, tree_bpe
from moodscope.llm.simhash import simhash
from moodscope.llm.tokenizing import read_tokenizer, tokenizer_path, word_encoder
from moodscope.session import work_dir

DOCS = "doc_id bigint, text string, source string, score double, print string, item_id int, ids string"
ODD = ["", None, " ", "\n", "é", "x" * 3000, "a b c d e f " * 3000, "Ünï 😀 test", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, a repeated row, and columns named like the operators' own."""
    rows = [(k, text, "s", 0.5, "p", 1, "i") for k, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[-1]], DOCS)


def _docs(spark, texts, sources=None):
    return spark.createDataFrame([(k, t, (sources or {}).get(k, "s"), 0.5, "p", 1, "i") for k, t in enumerate(texts)], DOCS)


def _labels(spark, values, column):
    return spark.createDataFrame([(k, v) for k, v in enumerate(values)], f"doc_id bigint, {column} int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd):
    benchmark = spark.createDataFrame([(1, "a b c d e f"), (2, None), (None, ""), (3, "é")], "item_id int, text string")
    toxic, good = (_labels(spark, [0, 1, None, 0], c) for c in ("toxic", "quality"))
    per_row = {
        "toxicity": lambda d: toxicity.score_toxicity(d, toxic),
        "quality": lambda d: quality.score_quality(d, good),
        "near_duplicates": fuzzy_dedup.near_duplicates,
        "personal_data": personal_data.find_personal_data,
        "encode": tree_bpe.encode_documents,
        "credentials": credentials.find_credentials,
        "sharding": lambda d: sharding.place_rows(d, "doc_id", ["a", "b"], 101),
    }
    for name, operator in per_row.items():
        assert operator(odd).count() == len(ODD) + 1, name
        assert operator(odd.limit(0)).count() == 0, name
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(odd, benchmark).collect()}
    assert found == {(4, 3), (6, 1)}
    assert decontaminate.find_leaks(odd, benchmark.limit(0)).count() == 0
    assert decontaminate.drop_contaminated(odd, benchmark).count() == len(ODD) - 1


def test_a_repeated_id_gives_one_row_to_learn_from(spark):
    ids = [k for k in range(20) if zlib.crc32(str(k).encode()) % 5][:3]  # none of them held out
    documents = spark.createDataFrame([(ids[0], f"text {k}") for k in range(50)] + [(ids[1], "b"), (ids[2], None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, 1) for k in ids], "doc_id bigint, toxic int")
    rows = [r.text for r in labelled.training_rows(documents, labels, "toxic", 3).collect()]
    assert len(rows) == 2 and "b" in rows


def test_counterfactual_penalty_moves_weight_off_group_names(spark):
    # Made-up sentences in which one group is named mostly in toxic texts.
    rows = [(f"muslim people are scum {k % 7}", 1) for k in range(40)] + [(f"nice christian people {k % 5} here", 0) for k in range(40)]
    rows += [("muslim neighbours came by", 0), ("what scum", 1)]
    data = spark.createDataFrame([(f"{t} w{k}", y) for k, (t, y) in enumerate(rows)], "text string, label int")
    import pyarrow as pa

    texts = pa.array(["a muslim family", "a christian family", "they are scum"])
    free, tied = (toxicity.fit_toxicity(data, penalty=p).scores(texts) for p in (0.0, 20.0))
    assert abs(tied[0] - tied[1]) < 0.5 * abs(free[0] - free[1])
    assert tied[2] > 0.5


def test_quality_learns_a_pair_that_matters_only_together():
    random_rows = np.random.default_rng(1).integers(0, 2, (400, 2))
    feature = np.where(random_rows, [0, 1], [2, 3]).ravel()
    rows = quality.Rows(feature, np.ones(800), np.arange(0, 801, 2))
    machine = quality.FactorisationMachine(0.0, np.zeros(quality.N_FEATURES), np.zeros((quality.N_FEATURES, quality.RANK)))
    machine.vectors[[0, 1], 0] = 2.0
    both = random_rows.all(1)
    assert (machine.scores(rows)[both] > 0.9).all() and np.allclose(machine.scores(rows)[~both], 0.5)


def test_golay_code_is_perfect_and_keys_overlap():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 500)
    keys = fuzzy_dedup.golay_keys(words, 23)
    assert set((keys >= 0).sum(1)) == {1, 6}
    for i, j in ((0, 1), (5, 22), (9, 10)):
        other = fuzzy_dedup.golay_keys(words ^ (1 << i) ^ (1 << j), 23)
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(keys, other))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(40)]
    for _ in range(160):
        copy = rng.choice(texts).split()
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    prints, root = [simhash(t) for t in texts], list(range(len(texts)))
    for _ in texts:  # smallest neighbour, until nothing changes
        new = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == root:
            break
        root = new
    got = {r.doc_id: r.component_id for r in fuzzy_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert [got[k] for k in range(len(texts))] == root and 40 <= len(set(root)) < 200


def test_dropping_near_copies_keeps_documents_without_an_id_of_their_own(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(120)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[0]), (8, texts[4]), (9, texts[4]), (10, texts[5])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_passages_are_found_with_small_edits_and_fragments_are_not(spark):
    item = " ".join(f"word{k}" for k in range(60))
    edited = item.replace("word30", "other")
    rest = " ".join(f"rest{k}" for k in range(80))
    texts = [f"{rest} {item} {rest}", f"{rest}\n{item.upper()}!", f"{rest} {edited}", " ".join(item.split()[:30]) + rest, rest]
    benchmark = spark.createDataFrame([("a", item), ("b", "completely different words in this item here")], "item_id string, text string")
    found = {r.doc_id: (r.item_id, round(r.similarity, 3), r.first_word) for r in decontaminate.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {0: ("a", 1.0, 80), 1: ("a", 1.0, 80), 2: ("a", round(51 / 61, 3), 80)}


def test_passages_are_found_in_capitals_with_accents(spark):
    item = " ".join(f"été{k} über{k} señor{k}" for k in range(20))
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = decontaminate.find_leaks(_docs(spark, [item.upper(), item]), benchmark).collect()
    assert sorted((r.doc_id, r.similarity) for r in found) == [(0, 1.0), (1, 1.0)]


def test_strict_personal_data_equals_the_plain_patterns():
    rng = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(rng.choices("a1@.-_% é", k=rng.randint(0, 30)))
        assert [(a, b) for a, kind, b in personal_data.strict_spans(text) if kind == 0] == [m.span() for m in email.finditer(text)]
    # Made-up numbers: a card number that passes its check digit, one that does not, and others.
    text = "4111 1111 1111 1111, 4111111111111112, +1 (555) 010-9999, 10.0.0.255 and 10.0.0.256"
    assert [text[a:b] for a, _, b in personal_data.strict_spans(text)] == ["4111 1111 1111 1111", "+1 (555) 010-9999", "10.0.0.255"]


def test_personal_data_is_counted_by_kind_wherever_it_stands(spark):
    # Made-up numbers and addresses: two phone numbers first, then an IP address.
    row = personal_data.find_personal_data(_docs(spark, ["+1 (555) 010-9999, +1 (555) 010-9998, 10.0.0.255"])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (0, 1, 0, 2)


def test_a_common_format_leaves_room_for_the_other_kinds(spark):
    # Made-up phone numbers of one format, one of them in two copies of a text, and a few addresses.
    texts = [f"w{k} +1 (555) 010-{k:04d}" for k in range(2000)] + [f"w{k} someone{k}@example.com" for k in range(5)] + ["w7 +1 (555) 010-0007"]
    rows = [r for r in personal_data._described(_docs(spark, texts)).collect() if r.wanted]
    kinds, n = np.array([r.features[:4] for r in rows]), np.array([r.n for r in rows], float)
    assert (n @ kinds).tolist() == [20, 0, 0, 8000]  # every example counts
    assert (personal_data._weights(kinds, np.ones(len(rows), int), n) @ kinds).round(6).tolist() == [20, 0, 0, 5000]


def test_looser_personal_data_is_found_and_dates_are_not(spark):
    # Made-up addresses and numbers; looser phone numbers are as common as strict ones.
    texts = [f"w{k} +1 (555) 010-{k:04d} or 555-010-{k:04d} and someone{k}@mail.example.com" for k in range(200)]
    model = personal_data.fit_personal_data(_docs(spark, texts))
    looser = ["Call 555-010-9999 now", "or 1 555 010 9999.", "jane.doe (at) mail.example.com. Then", "jane [at] example [dot] com"]
    assert [model._redacted(t) for t in looser] == ["Call <PHONE> now", "or <PHONE>.", "<EMAIL>. Then", "<EMAIL>"]
    for text in ("on 2024-01-31 we", "on 31.01.2024 we", "order 5550109999", "sum 12.500.000", "see me (at) home", "4111111111111112"):
        assert model._redacted(text) == text


def test_the_word_before_a_number_decides(spark):
    # Made-up phone numbers, in varied places.
    texts = [f"w{k} {('call', 'or', 'see', 'phone')[k % 4]} +1 (555) 010-{k:04d} w{k}" for k in range(300)]
    model = personal_data.fit_personal_data(_docs(spark, texts))
    assert model._redacted("please call 555-010-9999 now") == "please call <PHONE> now"
    assert model._redacted("your order 555-010-9999 now") == "your order 555-010-9999 now"


def test_a_long_text_full_of_numbers_takes_linear_time(spark):
    texts = [f"w{k} call +1 (555) 010-{k:04d} w{k}" for k in range(300)]  # made-up phone numbers
    model = personal_data.fit_personal_data(_docs(spark, texts))
    text = "call 555-010-9999 or +1 (555) 010-9999, " * 50_000
    start = time.monotonic()
    assert model._redacted(text) == "call <PHONE> or <PHONE>, " * 50_000
    assert time.monotonic() - start < 30


def test_copied_examples_are_told_from_live_credentials(spark):
    # Made-up credentials, in unrelated texts and in copies of one text.
    example, own, rng = "Zx81Qp4mWv7Lk2Rt9Bn3", "Hy62Tr8nCd5Jm1Gs4Vw7", random.Random(10)
    words = [[f"w{rng.randrange(900)}" for _ in range(80)] for _ in range(7)]
    texts = [f"key {example} {' '.join(w)}" for w in words[:6]]
    texts += [f"mine {own} {' '.join([*words[6][:k], 'edited', *words[6][k:]])}" for k in (10, 20, 30, 30, 30, 30)]
    texts += ["password = 'hunter2hunter2'"]
    found = {r.doc_id: r for r in credentials.find_credentials(_docs(spark, texts, {k: f"owner{k}" for k in range(12)})).collect()}
    for k in range(6):
        assert (found[k].spans, found[k].copied, found[k].n_live, found[k].n_copied) == ("random:4:24", "random:4:24", 0, 1)
        assert (found[k + 6].spans, found[k + 6].copied, found[k + 6].n_live, found[k + 6].n_copied) == ("random:5:25", "", 1, 0)
    assert (found[12].spans, found[12].n_assign, found[12].n_live) == ("assign:0:26", 1, 1)
    assert found[12].base_sha256 == hashlib.sha256(b"assign:0:26").hexdigest()


def test_credentials_are_counted_by_kind_wherever_they_stand(spark):
    # Made-up credentials: hex digits first, then two assignments, then an access key.
    text = f"{'0a' * 16} token=abcdefgh secret=abcdefgh AKIA{'B' * 12}"
    row = credentials.find_credentials(_docs(spark, [text, None])).orderBy("doc_id").first()
    assert (row.n_assign, row.n_access, row.n_hex) == (2, 1, 1)


def test_tree_encoding_equals_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    plain, rng = Tokenizer.from_file(path), random.Random(6)
    parts = ["a", "b", "re", " ", "\n", ".", "'s", "'", "É", "1", "<|endoftext|>", "́", "中"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(1500)] + ["ab" * 5000, "word " * 4000]
    for leaf, window in ((8, 4), (40, 16)):
        encoder = tree_bpe.TreeEncoder(word_encoder(read_tokenizer(path)), leaf, window)
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_records_round_trip(spark, odd):
    path, folder = tokenizer_path("byte_bpe_50k.json"), work_dir(spark, "records")
    index = token_records.write_records(odd, folder, path)
    plain, want, start = Tokenizer.from_file(path), [], 0
    rows = token_records.read_records(index.orderBy(F.rand(1)), folder).join(token_records.part_starts(index), "part")
    for text in [*ODD, ODD[-1]]:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted((r.part_start + r.start_in_part, r.n_tokens, zlib.crc32(r.ids)) for r in rows.collect()) == want


def test_a_damaged_record_is_an_error():
    record = bytearray(token_records.frame(token_records.pack_ids(np.array([7, 70_000]))))
    assert token_records.unpack_ids(token_records.unframe(bytes(record))).tolist() == [7, 70_000]
    record[-6] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_records.unframe(bytes(record))


def test_every_row_is_written_once_to_its_shard(spark, tmp_path):
    shards = [f"s{k}" for k in range(5)]
    rows = [(k % 97 if k % 3 else None, f"text {k}", "old", k) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, number int")
    sharding.write_shards(docs, "doc_id", shards, str(tmp_path / "shards"), 101)
    table = sharding.slot_table(shards, 101)
    slots = {r.doc_id: r.slot for r in docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(101)).alias("slot")).distinct().collect()}
    stored = {name: spark.read.parquet(str(tmp_path / "shards" / f"shard={name}")).collect() for name in shards}
    assert sorted((r.number, r.text, name) for name, part in stored.items() for r in part) == [(k, t, shards[table[slots[d]]]) for d, t, _, k in rows]


def test_removing_a_shard_moves_few_slots():
    shards = [f"s{k}" for k in range(20)]
    before, after = sharding.slot_table(shards, 5003), sharding.slot_table(shards[:-1], 5003)
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    assert np.mean([a == b for a, b in zip(before, after) if a != 19]) > 0.7
    with pytest.raises(ValueError, match="prime"):
        sharding.slot_table(shards, 5000)


def test_classifiers_hold_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label in ((toxicity.toxicity_job, "toxic"), (quality.quality_job, "quality")):
        rows = job(spark, folder).where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
        assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.97
