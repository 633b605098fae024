"""Tokenizer alignment against a walk over both token lists, on texts made up for these tests."""

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm import alignment
from ordermart.llm.tokens import plain_tokenizer, tokenizer_file

TEXTS = [
    None, "", " ", "one", " one", "one ", "  a  b ", "\n\n a\t b\n", "a b　c d", "é ü ñandú Straße", "a▁b", "\x00a b",
    "<|endoftext|> a<s></s> <0x0A>", "😀😀 😀 日本語のテキスト", "ﬁ Å", "x" * 5000, " " * 3000 + "x", "antidisestablishmentarianism again",
    "antidisestablishmentarianism again", "the cat sat on the mat, the cat sat on the unbelievably soft mat " * 40, "again and again one",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x", "x", "x"), (3, "one", "x", "x", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a string, block string, a string").repartition(3)


@pytest.fixture(scope="module")
def walk():
    """Groups of A and B ids of a text, found by walking along both lists."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    names = plain_tokenizer(tokenizer_file("byte_bpe_50k.tiktoken")).bytes

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        sizes = [len(names[i]) for i in a], [len(piece_bytes(i)) for i in b]
        if b"".join(names[i] for i in a) != (" " + text).encode() or b"".join(map(piece_bytes, b)) != (" " + text).encode():
            return []
        found, i, j, at, other = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= other:
                found[-1][0].append(a[i])
                at, i = at + sizes[0][i], i + 1
            else:
                found[-1][1].append(b[j])
                other, j = other + sizes[1][j], j + 1
            if at == other:
                found.append(([], []))
        return found[:-1]

    return groups


@pytest.mark.parametrize("block", [alignment.BLOCK, 50])
def test_alignment_matches_a_walk_over_the_tokens(docs, walk, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    found = alignment.aligned_documents(docs).collect()
    assert len(found) == len(TEXTS) + 2
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    groups = {(i, t): walk(t) for i, t in rows}
    links = {k: Counter((a, b) for x, y in g for a in x for b in y) for k, g in groups.items()}
    count = Counter(pair for row in rows for pair in links[row])
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = Counter()
    for row in rows:
        g, own = groups[row], links[row]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        expected[
            row[0], sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), own.total(),
            sum(n for p, n in own.items() if count[p] == highest[p[0]]), sum(n * count[p] for p, n in own.items()),
            hashlib.sha256(text.encode()).hexdigest() if g else "",
        ] += 1
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found) == expected


def test_wide_groups_count_equal_links():
    first, second = [7] * 100 + [8], [5] * 99 + [6]
    groups, pairs, times = alignment.align(first, second, [(len(first), len(second))])
    assert len(pairs) == 8 * 4 and sum(memoryview(times).cast("q")) == len(first) * len(second)
    assert groups == ",".join(map(str, first)) + "|" + ",".join(map(str, second))


def test_no_documents(docs):
    assert alignment.aligned_documents(docs.where("doc_id > 99")).count() == 0
