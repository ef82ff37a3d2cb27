"""Token alignment against a plain version that compares all pairs of tokens."""

import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from costclock.llm import token_alignment
from costclock.llm.token_alignment import align_tokenizers
from costclock.llm.tokens import _byte_alphabet, tokenizer_file

FILES = [tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")]
ODD = ["a  b   c ", " leading", "▁ marks", "tabs\tand\r\nlines\n\n", "<s> <unk> </s> <0x41>", "3.14, etc...", "日本語のテキスト", "é   x", "\0 nul", "ﬁ ½", "word", "word word"]


def spans(ids, spell):
    found, at = [], 0
    for i in ids:
        found.append((at, at + len(spell(i)), i))
        at += len(spell(i))
    return found


@pytest.mark.parametrize("common_pairs", [5, 1_000_000])
def test_alignment_matches_all_pairs(spark, odd_docs, data_root, common_pairs):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = {c: x for x, c in _byte_alphabet().items()}
    spell_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes.fromhex(m[1]) if (m := re.fullmatch("<0x(..)>", b.id_to_piece(i))) else b.id_to_piece(i).replace("▁", " ").encode()
    real = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").where("doc_id % 7 = 0 and length(text) < 3000")
    docs = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string").union(odd_docs.select("doc_id", "text").where("length(text) < 1000 or text is null")).union(real)
    rows, counts = [], Counter()
    for r in docs.collect():
        text = r.text or ""
        x, y = spans(a.encode(" " + text, add_special_tokens=False).ids, spell_a), spans(b.encode(text), spell_b)
        same = text and all(b"".join(f(i) for *_, i in s) == (" " + text).encode() for f, s in ((spell_a, x), (spell_b, y)))
        x, y = (x, y) if same else ([], [])
        links = [(p[2], q[2]) for p in x for q in y if p[0] < q[1] and q[0] < p[1]]
        counts.update(links)
        cuts = sorted({p[1] for p in x} & {q[1] for q in y})
        part = lambda s, lo, hi: ",".join(str(i) for _, end, i in s if lo < end <= hi)
        rows.append((r.doc_id, len(x), len(y), links, ";".join(f"{part(x, lo, hi)}|{part(y, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)), len(cuts)))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = Counter((k, n, m, cuts, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), groups) for k, n, m, links, groups, cuts in rows)
    assert Counter(map(tuple, align_tokenizers(docs, *FILES, common_pairs=common_pairs).collect())) == expected


def test_nothing_to_align(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id string, text string"), *FILES).count() == 0
    assert align_tokenizers(spark.createDataFrame([("a", None), (None, "")], "doc_id string, text string"), *FILES).where("n_a = 0 and groups = ''").count() == 2


def test_aligning_gives_up_the_tokenizers():
    token_alignment._tokenizers(*FILES)
    one, other = token_alignment._spellings(*FILES)
    assert token_alignment._tokenizers.cache_info().currsize == 0
    assert len(one.sizes) > 0 and len(other.sizes) > 0


def test_ids_take_as_few_bytes_as_their_vocabulary_allows(spark):
    docs = spark.createDataFrame([("a", "one two three")], "key string, text string")
    row = token_alignment._tokenized(docs, *FILES, "string").first()
    n = align_tokenizers(docs, *FILES, key="key").first()
    assert (len(row.a), len(row.b)) == (2 * n.n_a, 2 * n.n_b)
    few, many = (token_alignment._Spelling([b"x"] * size) for size in (1 << 16, (1 << 16) + 1))
    assert (token_alignment._id_type(few).itemsize, token_alignment._id_type(many).itemsize) == (2, 4)
