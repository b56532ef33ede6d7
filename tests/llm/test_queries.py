"""Columns of the corpus queries against plain versions of their rules, over
whole tables with nulls and repeated texts, and the pipeline's stages."""

import hashlib
import os
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from jobsift.llm import bytebpe, lines, passages, shingles, tokencount

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    return dict(sorted((r.doc_id, r.text or "") for r in rows))


def results(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_passage_digests(spark, folder, texts):
    seen, want = set(), {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        want[doc] = (len(words), len(gone), digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert results(passages.passage_digests(spark, folder)) == want


def test_line_digests(spark, folder, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    first, want = {}, {}
    for doc, text in texts.items():
        for line in text.split("\n"):
            first.setdefault(key(line), doc)
    for doc, text in texts.items():
        found = text.split("\n")
        kept = [x for x in found if len(key(x)) < 10 or first[key(x)] == doc]
        want[doc] = (len(found), len(found) - len(kept), digest("\n".join(kept)))
    assert results(lines.line_digests(spark, folder)) == want


@needs_tokenizers
def test_token_counts(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    sizes = {doc: len(model.encode(text, num_threads=1)) for doc, text in texts.items()}
    want = {doc: (len(text.encode()), sizes[doc], sizes[doc] > 4096) for doc, text in texts.items()}
    assert results(tokencount.token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit")) == want


@needs_tokenizers
def test_encoding_digests_decode_to_the_text(spark, folder, texts):
    got = bytebpe.encoding_digests(spark, folder).select("doc_id", "decoded_sha256")
    assert results(got) == {doc: (digest(text),) for doc, text in texts.items()}


def test_near_copy_classes(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    ids = [doc for doc in sets if sets[doc]]
    for i, one in enumerate(ids):
        for two in ids[i + 1 :]:
            small, large = sorted((len(sets[one]), len(sets[two])))
            if 100 * small >= 75 * large and 100 * len(sets[one] & sets[two]) >= 75 * len(sets[one] | sets[two]):
                low, high = sorted((find(one), find(two)))
                root[high] = low
    got = shingles.near_copy_classes(spark, folder).select("doc_id", "n_shingles", "component_id")
    assert results(got) == {doc: (len(sets[doc]), find(doc)) for doc in sets}


def test_pipeline_stages_drop_only_what_they_judge(spark, folder):
    # Texts made up for this test.
    own = [" ".join(f"word{i}x{n}" for n in range(40)) for i in range(6)]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(own)]
    near = own[0].replace("word0x39", "changed")
    rows += [(10, near, "en", "web", len(near)), (11, None, None, None, None), (12, "", "en", "web", 0)]
    rows += [(13, own[1] + "\na new line of its own", None, "web", 0), (14, own[2], "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    left = corpus_pipeline.drop_lines(spark, docs, folder)
    assert left.columns == docs.columns
    kept = {r.doc_id: (r.text, r.n_chars) for r in left.collect()}
    assert set(kept) == {0, 1, 2, 3, 4, 5, 10, 11, 12, 13}
    assert kept[13] == ("a new line of its own", 21)

    alone = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert alone.columns == docs.columns
    assert {r.doc_id for r in alone.collect()} == {0, 1, 2, 3, 4, 5, 11, 12}


@needs_tokenizers
def test_pipeline_encodes_what_is_left(spark, folder, texts):
    got = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in got.collect()}
    assert 0 < len(ids) < len(texts) and ids <= set(texts)
    assert got.where(F.size("token_ids") != F.col("n_tokens")).count() == 0
