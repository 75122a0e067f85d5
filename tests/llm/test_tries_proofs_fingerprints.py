"""Conversation tries, Merkle manifests and fingerprints on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from docfold.llm.fingerprints import PrefixHashes, common_start, fingerprint, fingerprint_likeness, likeness, text_fingerprint
from docfold.llm.list_digests import list_digests
from docfold.llm.merkle import build_manifest, fold_proof, prove, record_digest
from docfold.llm.prefix_trie import conversation_trie

# Made-up chat turns: (conversation, turn, role, text).
TURNS = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, None, "user", "hi"), (2, 5, "bot", "hello"), (2, 6, "user", "bye"),
         (3, 0, "user", "hi"), (3, 1, "bot", "what?"), (4, 0, None, None), (5, 0, "", ""), (5, 0, "", ""), (7, 2, "user", "hi")]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_trie_of_small_conversations(spark):
    turns = spark.createDataFrame(TURNS, TURN_SCHEMA).withColumn("depth", F.lit("a column of the caller's"))
    ids = spark.createDataFrame([(0,), (1,)], "conv_id long")
    for cells in (1 << 20, 1):  # with a single cell nothing is screened out
        trie = conversation_trie(turns, ids, cells)
        assert {tuple(r) for r in trie.nodes.collect()} == {
            (0, 0, None, 7, 2, 3, 11), (1, 1, 0, 4, 2, 2, 11), (1, 2, 1, 2, 1, 1, 5), (2, 3, 1, 1, 0, 1, 0),
            (3, 2, 1, 1, 0, 1, 0), (4, 1, 0, 2, 1, 1, 0), (5, 2, 4, 1, 0, 1, 0)}
        assert {tuple(r) for r in trie.ends.collect()} == {(0, 0, 0), (1, 2, 1), (2, 3, 2), (3, 2, 3), (4, 1, 4), (5, 2, 5), (1, 1, 7)}


def test_trie_of_no_conversations_and_of_a_long_one(spark):
    empty = conversation_trie(spark.createDataFrame([], TURN_SCHEMA))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
    long = spark.range(6000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.lit("again").alias("text"))
    assert conversation_trie(long).nodes.agg(F.count("*"), F.max("depth")).first() == (6001, 6000)


def test_digests_of_lists(spark):
    rows = spark.range(30000).select(F.expr("id % 7 div 6").alias("k"), (30000 - F.col("id")).alias("v"))
    found = dict(list_digests(rows.repartition(5), ["k"], "v").collect())
    for key in (0, 1):
        values = sorted(30000 - i for i in range(30000) if i % 7 // 6 == key)
        assert found[key] == hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def test_proofs_lead_to_the_root_only_from_right_rows(spark):
    langs = F.when(F.col("id") < 5000, "en").when(F.col("id") == 5000, "de").when(F.col("id") < 5010, F.lit(None))
    rows = spark.range(5020).select("id", langs.otherwise("fr").alias("lang"), F.lit("x").alias("tree")).unionAll(
        spark.sql("select 5000L, 'de', 'x'"))  # a repeated row
    manifest = build_manifest(rows.withColumn("leaf", record_digest(["id", "lang"])), "id", "lang")
    proofs = prove(manifest, manifest.leaves.where("row.id % 97 = 3 or row.id >= 4999"))
    other = F.when(F.col("row.id") % 2 == 0, F.col("row.leaf")).otherwise(F.sha2(F.lit("other"), 256))
    right = proofs.select("row.id", (fold_proof(other, F.col("places"), F.col("siblings")) == manifest.root).alias("right"),
                          F.size(F.flatten("siblings")).alias("n")).collect()
    assert len(right) == 74 and all(r.right == (r.id % 2 == 0) for r in right)
    assert {r.n for r in right if r.id == 5000} == {1 + 3}
    again = build_manifest(rows.repartition(7).withColumn("leaf", record_digest(["id", "lang"])), "id", "lang")
    assert again.root == manifest.root
    nothing = build_manifest(rows.limit(0).withColumn("leaf", F.lit("")), "id", "lang")
    assert nothing.root is None and prove(nothing).count() == 0


def test_record_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("-", None), (None, None)], "a string, b string")
    assert rows.select(record_digest(["a", "b"])).distinct().count() == 6


def test_common_extensions_equal_a_plain_comparison():
    pick = random.Random(5)
    for _ in range(300):
        a = "".join(pick.choice("abя") for _ in range(pick.randint(0, 30)))
        b = a[:pick.randint(0, 30)] + "".join(pick.choice("abя") for _ in range(pick.randint(0, 30)))
        i, j, n = pick.randint(0, len(a)), pick.randint(0, len(b)), 0
        while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
            n += 1
        assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == n


def test_likeness_follows_the_edit():
    text = " ".join(str(n * n) for n in range(30000))  # longer than one block
    middle = len(text) // 2
    for edited, least, most in ((text, 1, 1), (text[:middle] + "new " + text[middle:], 0.9, 0.999), (text[:middle], 0.45, 0.5),
                                (text[middle:], 0.45, 0.5), (text[::-1], 0, 0.01), ("", 0, 0)):
        assert least <= fingerprint_likeness(text_fingerprint(text), text_fingerprint(edited)) <= most
    assert fingerprint_likeness(text_fingerprint("aaaa"), text_fingerprint("aaa")) == 0.75


def test_fingerprints_as_columns(spark):
    rows = spark.createDataFrame([(None, ""), ("same", "same"), ("one", "once"), ("😀x", "😀")], "a string, b string")
    found = rows.select(likeness(fingerprint("a"), fingerprint("b")), common_start("a", "b")).collect()
    assert [tuple(r) for r in found] == [(1.0, 0), (1.0, 4), (0.75, 2), (0.5, 1)]
    assert rows.limit(0).select(fingerprint("a")).count() == 0


def test_texts_of_a_batch_are_read_one_at_a_time():
    texts = pa.array([f"{n} made up for the test " * 4000 for n in range(200)] + [None])
    tracemalloc.start()
    found = fingerprint.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[3].as_py() == text_fingerprint(texts[3].as_py()) and found[200].as_py() == text_fingerprint("")
    assert peak < texts.nbytes / 2
