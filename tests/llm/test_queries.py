"""Each corpus query on small made-up tables: its columns, types, digests and counts."""

import base64
import hashlib
import math
import os
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loglens.llm import queries

SHARED = "".join(f"shared passage number {i}, " for i in range(30))
TEXTS = [None, "", "One two three four.", "ONE two three four.", "½ 3", SHARED + "end", "start é" + SHARED, "wörter und wörter", "the end of the day" * 900]
DOCS = [(10 * i, text, "de" if i == 7 else "en", "s", len(text or "")) for i, text in enumerate(TEXTS)]
PAGES = [(i, f"https://a.example/{i}", html) for i, html in enumerate([None, "", "<p>é</p>", "<p>é</p>", "<article>Main</article>"])]
VECTORS = [(i, [(i * 7 % 11 - 5) / 8, -0.26, i / 64], 0) for i in range(45)] + [(100, None, 0), (101, [1.0, None, 0.0], 0), (102, [math.nan, 0.0, 0.0], 0), (103, [math.inf, 0.0, 0.0], 0)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (
        ("documents", DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        ("pages", PAGES, "page_id long, url string, html string"),
        ("embeddings", VECTORS, "vec_id long, embedding array<float>, label int"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def results(df, schema):
    """Rows by their first column, after comparing names and types of the first columns with `schema`."""
    wanted = [tuple(column.split()) for column in schema.split(", ")]
    assert [(name, kind) for name, kind in df.dtypes][: len(wanted)] == wanted
    return {row[0]: tuple(row)[1 : len(wanted)] for row in df.collect()}


def sha256(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def vocabulary(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_repeated_passages(spark, tables):
    data = {doc: (text or "").encode() for doc, text, *_ in DOCS}
    windows = Counter(text[at : at + 400] for text in data.values() for at in range(len(text) - 399))
    expected = {}
    for doc, text in data.items():
        gone = [False] * len(text)
        for at in range(len(text) - 399):
            if windows[text[at : at + 400]] > 1:
                gone[at : at + 400] = [True] * 400
        runs = sum(now and not before for before, now in zip([False, *gone], gone))
        expected[doc] = (len(text), sum(gone), runs, sha256(bytes(byte for byte, out in zip(text, gone) if not out)))
    assert expected[50][1] > 400 and expected[80][2] == 1
    assert results(queries.repeated_passages(spark, tables), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string") == expected


def test_page_texts(spark, tables):
    found = results(queries.page_texts(spark, tables), "page_id bigint, url string, text string, n_chars bigint")
    assert found[0] == (PAGES[0][1], "", 0) and found[1] == (PAGES[1][1], "", 0)
    assert found[4] == (PAGES[4][1], "Main", 4)
    assert all(n == len(text) for _, text, n in found.values())


def test_packed_documents(spark, tables):
    df = queries.packed_documents(spark, tables)
    assert df.dtypes == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"), ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    encode = vocabulary("byte_bpe_50k.json").encode
    rows = df.collect()
    for doc, text, *_ in DOCS:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((row for row in rows if row.doc_id == doc), key=lambda row: row.piece)
        assert sum(row.length for row in mine) == len(ids)
        for row in mine:
            part = ids[row.start : row.start + row.length]
            assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))


def test_document_languages(spark, tables):
    found = results(queries.document_languages(spark, tables), "doc_id bigint, held_out boolean, lang_pred string, score double")
    assert {doc: held for doc, (held, *_) in found.items()} == {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc, *_ in DOCS}
    assert {doc for doc, (_, lang, _) in found.items() if lang == "und"} >= {0, 10, 40}
    assert all(0 <= score <= 1 for *_, score in found.values())


def test_archived_pages(spark, tables):
    payloads = {page: (html or "").encode() for page, _, html in PAGES}
    first = {}
    for page, payload in payloads.items():
        first.setdefault(payload, page)
    expected = {
        page: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if first[payload] == page else ("revisit", first[payload])))
        for page, payload in payloads.items()
    }
    assert results(queries.archived_pages(spark, tables), "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint") == expected


def test_encoded_documents(spark, tables):
    exact, expected = vocabulary("word_bpe_49k.json"), {}
    exact.no_truncation()
    exact.no_padding()
    for doc, text, *_ in DOCS:
        ids = exact.encode(text or "", add_special_tokens=False).ids
        expected[doc] = (len(ids), sha256(" ".join(map(str, ids))), sha256(exact.decode(ids, skip_special_tokens=False)))
    assert results(queries.encoded_documents(spark, tables), "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string") == expected


def test_near_copies(spark, tables):
    def fingerprint(text):
        words = lowered(text).split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    found = results(queries.near_copies(spark, tables), "doc_id bigint, fingerprint string, component_id bigint")
    assert {doc: mark for doc, (mark, _) in found.items()} == {doc: fingerprint(text) for doc, text, *_ in DOCS}
    assert (found[10][1], found[30][1]) == (0, 20)


def test_nearest_vectors(spark, tables):
    whole = {i: [math.floor(64 * x) for x in struct.unpack("3f", struct.pack("3f", *vector))] for i, vector, _ in VECTORS[:45]}
    expected = set()
    for query in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], vector)), i) for i, vector in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    df = queries.nearest_vectors(spark, tables)
    assert df.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert set(map(tuple, df.collect())) == expected


def test_exact_copies(spark, tables):
    groups = {}
    for doc, text, *_ in DOCS:
        groups.setdefault(lowered(text), []).append(doc)
    expected = {doc: (max(same), len(same), doc == max(same), sha256(text)) for text, same in groups.items() for doc in same}
    assert results(queries.copies(spark, tables), "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string") == expected


def test_phrase_collocations(spark, tables):
    df = queries.phrase_collocations(spark, tables)
    assert df.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *((name, "bigint") for name in ("a", "l", "r", "n", "score"))]
    words = sum(len([word for word in lowered(text).replace(".", " ").replace(",", " ").split(" ") if word]) for _, text, lang, *_ in DOCS if lang == "en")
    rows = df.collect()
    assert {(row.lang, row.n) for row in rows} == {("en", words)}
    assert sorted(row["rank"] for row in rows) == list(range(1, len(rows) + 1))
    assert all(row.score == 2000000 * row.a // (row.l + row.r) for row in rows)
    assert "passage number" not in {row.phrase for row in rows}  # part of "shared passage number"


def test_token_alignment(spark, tables):
    columns = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    found = results(queries.token_alignment(spark, tables), columns)
    assert found[0] == found[10] == (0, 0, 0, 0, 0, 0, "")
    left, right = vocabulary("byte_bpe_50k.json"), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert found[70][:2] == (len(left.encode(" " + TEXTS[7], add_special_tokens=False).ids), len(right.encode(TEXTS[7])))
    assert all(n_best <= n_links <= count_sum for _, _, _, n_links, n_best, count_sum, _ in found.values())


def test_document_token_counts(spark, tables):
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc, text, *_ in DOCS:
        n = len(pieces.encode(text or ""))
        expected[doc] = (len((text or "").encode()), n, n > 4096)
    found = results(queries.document_token_counts(spark, tables), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
    assert found == expected
