import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabkit.llm import token_files
from tabkit.llm.encoding import token_ids
from tabkit.llm.packing import Limits, pack_sequences
from tabkit.llm.splitting import NUMBER, WHITE, character_classes
from tabkit.llm.token_counts import count_tokens
from tabkit.llm.token_files import document_offsets, pack_values, read_token_files, unpack_values, write_texts, write_token_files
from tabkit.session import new_output_path

PARTS = ["'", " ", "th", "e", "s", "lly", "\n", "  ", "é", "日本", "😀", "12", "<|endoftext|>", "#!", "\t", "ing", " "]


def texts(spark, odd_docs):
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(800)]
    more = spark.createDataFrame([(100 + k, x) for k, x in enumerate(made)], "doc_id long, text string")
    return odd_docs.where("doc_id IS NOT NULL").select("doc_id", "text").distinct().union(more)


def library_ids(tokenizer, docs):
    own = Tokenizer.from_file(tokenizer)
    return {r.doc_id: own.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def test_counts_equal_the_library(spark, odd_docs, no_docs, tokenizer):
    docs = texts(spark, odd_docs)
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, tokenizer).collect()}
    assert found == {k: len(x) for k, x in library_ids(tokenizer, docs).items()}
    assert count_tokens(odd_docs, tokenizer).columns == odd_docs.columns
    assert count_tokens(no_docs, tokenizer).count() == 0


def test_values_survive_packing():
    rng = np.random.default_rng(0)
    sizes = np.array([*range(10), 1000, 0, 3])
    ends = np.append(0, np.cumsum(sizes))
    values = (rng.integers(0, 1 << 32, ends[-1]) >> rng.integers(0, 32, ends[-1])).astype(np.uint32)
    control, data = pack_values(values, ends)
    for k, (a, b) in enumerate(zip(control, data)):
        found = unpack_values(np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8))
        assert found[: sizes[k]].tolist() == values[ends[k] : ends[k + 1]].tolist() and not found[sizes[k] :].any()


def test_token_files_hold_every_document_in_order(spark, odd_docs, no_docs, tokenizer):
    docs = texts(spark, odd_docs)
    path = new_output_path(spark, "token_files")
    write_token_files(token_ids(docs, tokenizer, end_id=2), path)
    ids = {k: np.array([*x, 2], "<u4").tobytes() for k, x in library_ids(tokenizer, docs).items()}
    files = read_token_files(spark, path)
    assert {r.doc_id: bytes(r.ids) for r in files.collect()} == ids
    direct = new_output_path(spark, "token_files")
    write_texts(docs, tokenizer, 2, direct)
    assert {r.doc_id: bytes(r.ids) for r in read_token_files(spark, direct).collect()} == ids
    ranks = [spark.read.parquet(f"{x}/ranks").orderBy("rank").collect() for x in (path, direct)]
    assert ranks[0] == ranks[1]
    start = 0
    for row in document_offsets(files).orderBy("doc_id").collect():
        own = ids[row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own) // 4, zlib.crc32(own))
        start += row.n_tokens
    empty = new_output_path(spark, "token_files")
    write_token_files(token_ids(no_docs, tokenizer, end_id=2), empty)
    assert document_offsets(read_token_files(spark, empty)).count() == 0
    empty = new_output_path(spark, "token_files")
    write_texts(no_docs, tokenizer, 2, empty)
    assert document_offsets(read_token_files(spark, empty)).count() == 0


def test_files_follow_each_other_in_order_of_id(spark, monkeypatch):
    monkeypatch.setattr(token_files, "PART_DOCS", 100)
    ids = F.unhex(F.lit("0100000002000000")).alias("ids")
    path = new_output_path(spark, "token_files")
    write_token_files(spark.range(2000).select((F.col("id") * 7919 % 2003).alias("doc_id"), ids).repartition(5), path)
    files = sorted(spark.read.parquet(f"{path}/tokens").inputFiles())
    found = [r.doc_id for x in files for r in spark.read.parquet(x).select("doc_id").collect()]
    assert len(files) > 10 and len(found) == 2000 and found == sorted(found)
    offsets = document_offsets(read_token_files(spark, path)).orderBy("doc_id").collect()
    assert [r.start for r in offsets] == list(range(0, 4000, 2))


def test_classes_follow_the_library():
    """Every letter and number stays with a plain one in the library's pieces, and nothing else does."""
    classes, splitter = character_classes(), ByteLevel(add_prefix_space=False, use_regex=True)
    points = [x for x in range(0x21, 0x110000, 7) if not 0xD800 <= x < 0xE000 and classes[x] != WHITE and x != ord("'")]
    for near, wanted in (("a", classes[points] < NUMBER), ("1", classes[points] == NUMBER)):
        begins = {span[0] for _, span in splitter.pre_tokenize_str("".join(f"\n{chr(x)}{near}" for x in points))}
        assert [3 * k + 2 not in begins for k in range(len(points))] == wanted.tolist()


def packed_tokens(examples, limits):
    """Check the packing of ``examples`` (id: (ids, loss)) and return its share of padding."""
    rows = pack_sequences(examples, limits).toPandas()
    source = {r.doc_id: r for r in examples.collect()}
    for key, own in rows.sort_values("start").groupby("doc_id"):
        ids = bytes(source[key].ids)
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and own["length"].sum() * 4 == len(ids)
        for x in own.itertuples():
            assert x.ids_crc32 == zlib.crc32(ids[4 * x.start : 4 * (x.start + x.length)])
    assert set(rows["doc_id"]) == {k for k, r in source.items() if r.ids}
    whole = padded = 0
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        total = own["length"].sum()
        assert own["offset"].tolist() == [0, *np.cumsum(own["length"])[:-1]]
        assert total <= limits.tokens and len(own) <= limits.segments and own["loss_tokens"].sum() <= limits.loss_tokens
        whole += total if total & (total - 1) == 0 else limits.tokens
        padded += 0 if total & (total - 1) == 0 else limits.tokens - total
    return padded / max(1, whole)


def test_documents_fill_their_sequences(spark, odd_docs, no_docs, tokenizer):
    tokens = token_ids(texts(spark, odd_docs), tokenizer, end_id=1).selectExpr("doc_id", "ids", "CAST(NULL AS BINARY) AS loss")
    assert packed_tokens(tokens, Limits()) < 0.01
    assert pack_sequences(tokens.limit(0)).count() == 0


def test_instruction_data_keeps_all_three_limits(spark):
    """Made-up exchanges: a prompt without loss and an answer that bears it."""
    rng = random.Random(2)
    rows = []
    for k in range(3000):
        prompt, answer = rng.randint(1, 300), rng.choice([1, 5, 40, 700])
        ids = np.arange(prompt + answer, dtype="<u4") + k
        rows.append((k, bytearray(ids.tobytes()), bytearray(bytes(prompt) + b"\1" * answer)))
    examples = spark.createDataFrame(rows, "doc_id long, ids binary, loss binary").coalesce(2)
    assert packed_tokens(examples, Limits(tokens=1024, segments=12, loss_tokens=600)) < 0.12
