"""Token ids against a plain merge loop and the tiktoken library, and back to text."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from keyedflow.llm import bpe, jobs

TEXTS = [
    "It's a small test, isn't it?  12345 words\n\n  end ",
    "",
    "Größe naïve 漢字かな русский язык 🙂👍🏽 ﬁ é",
    "\x00\x1c\x85   tabs\t\t and\r\nlines \n",
    "<|endoftext|> is ordinary text",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 40,
    "x" * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return bpe.Tokenizer(vocabulary)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return tiktoken.Encoding("same ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def plain_merge(word, ranks):
    parts = [bytes([value]) for value in word]
    while True:
        found = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not found:
            return [ranks[part] for part in parts]
        _, k = min(found)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def test_merges_like_a_plain_loop():
    rng = random.Random(5)
    ranks = {bytes([value]): value for value in range(256)}
    while len(ranks) < 400:
        known = [word for word in ranks if set(word) <= set(b"abc")]
        ranks.setdefault(rng.choice(known) + rng.choice(known), len(ranks))
    for _ in range(500):
        word = bytes(rng.choices(b"abc", k=rng.randint(1, 40)))
        assert bpe.merged(word, ranks) == plain_merge(word, ranks)


def test_every_token_has_a_place_of_its_own(tokenizer, vocabulary):
    words = pa.array([*vocabulary, b"not a token", b"", b"\xff\xfe\xfd"], pa.large_binary())
    places, known = tokenizer.table.find(words)
    assert sorted(places[: len(vocabulary)]) == list(range(len(vocabulary)))
    assert known[: len(vocabulary)].all() and not known[len(vocabulary) :].any()


def test_same_ids_as_tiktoken(tokenizer, expected):
    rng = random.Random(3)
    texts = TEXTS + ["".join(chr(rng.choice([rng.randrange(128), rng.randrange(0x3000)])) for _ in range(300)) for _ in range(100)]
    found = tokenizer.encode(texts)
    assert [ids.tolist() for ids in found] == [expected.encode_ordinary(text) for text in texts]
    assert [tokenizer.decode(ids).decode() for ids in found] == texts


def test_tables_of_texts(spark, tokenizer):
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate([*TEXTS, None])] + [(None, "no id", 0), (0, TEXTS[0], 0)], "doc_id int, text string, ids int")
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert [bytes(r["decoded"]).decode() for r in rows] == [*TEXTS, "", "no id", TEXTS[0]]
    assert rows[-1]["ids"] == rows[0]["ids"] and rows[len(TEXTS)]["ids"] == []
    assert bpe.encode(docs.where("doc_id > 99"), tokenizer).collect() == []


def test_unknown_ids_and_short_vocabularies_are_errors(tokenizer):
    with pytest.raises(pa.ArrowIndexError):
        tokenizer.decode(pa.array([60_000]).to_numpy())
    with pytest.raises(ValueError):
        bpe.Tokenizer({b"a": 0})


def test_job_digests(spark, small_dir, expected):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.document_tokens(spark, small_dir).collect()
    assert len(rows) == len(texts)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = expected.encode_ordinary(text)
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids)).encode()), digest(text.encode()))
