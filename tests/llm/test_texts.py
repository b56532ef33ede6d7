"""Text operators against plain versions of the same rules, on small odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm.bytebpe import ByteBpe, code_point_kinds, decode_texts, encode_texts, read_ranks
from jobsift.llm.lines import drop_repeated_lines
from jobsift.llm.passages import drop_repeated_passages
from jobsift.llm.shingles import Similarity, _short, judge, near_copy_groups, small_boundary
from jobsift.llm.tokencount import count_tokens
from jobsift.llm.words import text_buffers

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _texts():
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "été", "delta", "x", "漢字", "ß"]
    passage = " ".join(rng.choice(words) + str(i) for i in range(30))
    texts = [None, "", " \n\t ", "one", "one two three", "ONE two  three", passage, passage, f"start {passage} end", passage.upper()]
    texts += [" ".join(rng.choice(words) for _ in range(n)) for n in (4, 5, 6, 9, 40, 400)]
    texts += ["same " * 60, "a line that repeats\nshort\n  A LINE that repeats \r\nother", "a line that repeats\n\nshort"]
    base = [f"w{i}" for i in range(120)]
    for at in (None, 3, 60, 100):
        texts.append(" ".join(base if at is None else [*base[:at], "changed", *base[at + 1 :]]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "s", "bucket") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, rest string, n_lines string").repartition(3)


def test_repeated_passages(docs):
    got = {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in drop_repeated_passages(docs, 20).collect()}
    seen = set()
    for i, text in enumerate(_texts()):
        words = (text or "").encode().split()
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone.update(range(s, s + 20))
            seen.add(window)
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        assert got[i * 3] == (kept, len(words), len(gone))


def _key(line):
    return line.strip(" \t\n\x0b\x0c\r").encode().translate(LOWER)


def test_repeated_lines(docs):
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "rest", "n_lines", "n_dropped"]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in out.collect()}
    owner = {}
    for i, text in enumerate(_texts()):
        for line in (text or "").split("\n"):
            owner.setdefault(_key(line), i)
    for i, text in enumerate(_texts()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x).decode()) < 10 or owner[_key(x)] == i]
        assert got[i * 3] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_near_copies(docs):
    sets = []
    for text in _texts():
        words = (text or "").encode().translate(LOWER).split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for _ in root:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(docs).collect()}
    assert got == {i * 3: (len(s), root[i] * 3) for i, s in enumerate(sets)}


def test_half_hashes_never_misjudge_a_pair():
    rng, rule = np.random.default_rng(6), Similarity()
    told = set()
    for n in (1, 5, 40, 600, 5000):
        for shared in {int(n * f) for f in (0.5, 0.83, 0.857, 0.86, 0.9, 1)}:
            both = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2)
            x, y = np.sort(both[:n]), np.sort(both[n - shared : 2 * n - shared])
            got = judge(_short(x), n, _short(y), n, rule)
            told.add(got)
            assert got is None or got == rule.linked(shared, n, n)
    assert told == {True, False, None}


def test_boundary_follows_the_cost():
    rule = Similarity()
    assert small_boundary({1: 100}, rule) >= 1
    assert small_boundary({}, rule) == 0
    assert rule.linked(3, 4, 3) and not rule.linked(2, 3, 3)


@pytest.mark.parametrize("operator", [drop_repeated_passages, drop_repeated_lines, near_copy_groups])
def test_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(8)
    parts = [" ", "  ", "'", "'s", "'re", "'ll", "v", "e", "t", "a1", "²", "é", "\n", "\t", " ", "!", "😀", "漢", "<s>", "▁"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)] + ["a" * 3000, " " * 200]


def test_byte_bpe_matches_the_library(spark, odd_texts):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        tokens = read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids, begins = ByteBpe(tokens, code_point_kinds()).encode(*text_buffers(pa.array(odd_texts)))
    for text, a, b in zip(odd_texts, begins, begins[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, *odd_texts])], "id long, text string")
    encoded = encode_texts(rows, path)
    back = {r["id"]: (r["decoded"], r["token_ends"]) for r in decode_texts(encoded, path).collect()}
    assert back[0] == (b"", [])
    assert all(back[i + 1][0] == t.encode() and (not t or back[i + 1][1][-1] == len(t.encode())) for i, t in enumerate(odd_texts))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_match_the_library(spark, odd_texts, name):
    path = os.path.join(TOKENIZERS, name)
    if name.endswith(".model"):
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)

        def encode(text):
            return library.encode(text, add_special_tokens=False).ids

    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd_texts)] + [(-1, None)], "id long, text string")
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(rows, path).collect()}
    assert got.pop(-1) == (0, 0)
    assert got == {i: (len(t.encode()), len(encode(t))) for i, t in enumerate(odd_texts)}
