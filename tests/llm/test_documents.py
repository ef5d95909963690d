"""Operators on documents against brute-force versions, the tokenizer libraries and exact round trips.

All texts are made up for the tests.
"""

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomstat.llm import fingerprints, mixing, near_duplicates, pieces, sharding, token_counts, token_files, toxicity
from loomstat.session import new_run_dir

ODD = [None, "", "   ", "one", "A\tb\n\nc  d ", " \n x", "漢字 é \U0001F9FF" * 3, "aaaaaaaaaaaaaaaa ====== aaaa", "<|endoftext|> x<|endoftext|>",
       "it's 42\x85 \x1c fine", "word " * 30_000]


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, first_id=1):
    rows = [(first_id + i, t, f"s{i % 3}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, pieces int")


def shingles(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    found = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.mark.parametrize("neighbours", [12, 1])  # with one neighbour, nearly every shared band is a crowded one
def test_near_duplicates_match_all_pairs(spark, monkeypatch, neighbours):
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", neighbours)
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    texts = list(ODD)
    for group in range(12):
        base = words(group, 40 + 30 * group)
        texts.append(" ".join(base))
        for copy in range(6):
            edited = list(base)
            for place in random.Random(100 * group + copy).sample(range(len(base)), copy):
                edited[place] = "new"
            texts.append(" ".join(edited).upper() if copy == 1 else "  ".join(edited))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if component == [component[c] for c in component]:
            break
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts, 0)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ["a b c d e f", "A b c  d e f", None, "other words stand in this text"])
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    a, b, c = "a b c d e f", "other words stand in this text", "a b c d e f"
    docs = spark.createDataFrame([(1, b), (5, a), (5, b), (7, c), (3, c), (None, a)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, b), (3, a), (None, a)]


def test_corpus_keeps_one_of_documents_four_fifths_alike(spark):
    base = words(3, 400)
    texts = [" ".join(base)]
    for edits in (8, 20):  # each changes five shingles
        edited = list(base)
        for k in range(edits):
            edited[5 + k * (390 // edits)] = "new"
        texts.append(" ".join(edited))
    first, near, far = map(shingles, texts)
    assert 0.8 <= len(first & near) / len(first | near) < 0.85 and len(first & far) / len(first | far) < 0.8
    docs = table(spark, texts)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()) == [1, 3]
    assert near_duplicates.drop_near_duplicates(docs).count() == 3


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + [" ".join(words(s, 200, 10_000)) for s in range(20)]
    rows = token_counts.count_tokens(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [r.n_tokens > 1024 for r in rows]


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    with pytest.raises(ValueError):
        token_counts.MergeTable(definition)


def test_token_files_hold_the_library_ids(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(table(spark, ODD).repartition(3), path)
    ids = [library.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD]
    assert [r.ids for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect()] == ids
    index = token_files.token_file_index(spark, path).orderBy("doc_id").collect()
    assert [r.start for r in index] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert [r.ids_crc32 for r in index] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in ids]
    long = spark.read.parquet(path).orderBy(F.desc("n_tokens")).first()
    assert token_files.decode_block(long["words"], long["block_starts"], 1).tolist() == ids[-1][512:1024]


def test_columns_with_clashing_names(spark):
    docs = table(spark, ["a b c", "d e", None] * 4)
    for name in ("target", "lasts", "source_size", "mix", "copies", "size"):
        mixed = mixing.mixed_documents(docs.withColumn(name, F.lit(1)))
        assert mixed.columns == [*docs.columns, name] and mixed.count() == mixing.mixed_documents(docs).count()
    coded = pieces.encode_pieces(docs).withColumn("decoded", F.lit(1))
    assert pieces.decode_pieces(coded).columns.count("decoded") == 1


def test_packing_keeps_ids_of_any_size():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 5_000):
        ids = rng.integers(0, 2**63, n, dtype=np.uint64) >> rng.integers(0, 63, n).astype(np.uint64)
        assert (token_files.unpack(token_files.pack(ids, np.array([n]))[0]) == ids).all()


def test_pieces_restore_texts_and_score_best(spark):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(content)
    model.trainer_spec.model_type = 1  # the library then looks for the best sum of scores, too
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = ODD + ["the cat sat there", "Grüße an alle, wirklich"]
    rows = pieces.decode_pieces(pieces.encode_pieces(table(spark, texts))).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    for text, row in zip(texts, rows):
        if text and len(text) < 100:
            score = [sum(library.get_score(i) for i in ids) for ids in (row.pieces, library.nbest_encode_as_ids(text, 2)[0])]
            assert score[0] == pytest.approx(score[1])


def test_fingerprints_survive_edits(spark):
    texts = ODD + [" ".join(words(s, 60 + 40 * s, 5_000)) for s in range(12)]
    rows = {r.doc_id: r for r in fingerprints.edit_resistance(table(spark, texts, 0)).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        moved, following = len(text) // 3, plain[i - 1]
        edited = text[:len(text) - moved] + following[:moved]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == fingerprints.fingerprint(text)
        if i > len(ODD):
            assert rows[i].near_edited > 0.5 > 0.2 > rows[i].near_next


def test_common_subsequences_match_the_plain_table():
    rng = random.Random(1)
    pairs = [tuple("".join(rng.choices("ABCDab+/", k=rng.randrange(1, 65))) for _ in range(2)) for _ in range(60)]
    for (a, b), got in zip(pairs, fingerprints._common_lengths(pairs)):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert got == best[-1][-1]


def test_mix_reaches_its_targets(spark):
    texts = [" ".join(words(i, 5 + i % 60)) for i in range(3_000)] + ODD[:6]
    docs = table(spark, texts)
    rows = mixing.mix_sources(docs).select("doc_id", "source", "mix.*", mixing.word_count(F.col("text")).alias("size")).collect()
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "mix.copies").collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id - 1] or "").split()) and 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(t <= 2 * sizes[s] + 1e-6 and abs(taken[s] - t) <= 130 for s, t in target.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    few, more = sharding.fill_table(10), sharding.fill_table(11)
    counts = np.bincount(few)
    assert counts.max() - counts.min() <= 1
    assert np.mean(np.array(few) != np.array(more)) < 0.25
    docs = table(spark, [f"t{i}" for i in range(500)]).withColumn("shard", F.lit("other"))
    path = new_run_dir(spark, "shards-test")
    sharding.write_shards(docs, path, shards=5, files_per_shard=2)
    placed = {r.doc_id: r.shard for r in sharding.place_in_shards(docs, 5).collect()}
    assert {r.doc_id: r.shard for r in spark.read.parquet(path).collect()} == placed and len(placed) == 500


def test_toxic_documents_are_found(spark):
    bad = ["grobble", "snarfk", "blurgh"]  # invented stand-ins for slurs
    texts = [" ".join(words(i, 60) + ([bad[i % 3]] * (1 + i % 4) if i % 4 == 0 else [])) for i in range(800)] + [None, ""]
    docs = table(spark, texts, 0)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity(docs, labels).collect()
    assert all(r.toxic == (r.doc_id % 4 == 0 and bool(r.text)) for r in rows)
    assert all(0 <= r.severity <= 2 for r in rows)
    assert not toxicity.toxicity(docs, labels.limit(0)).where("toxic").count()
