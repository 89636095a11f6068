"""Token alignment against a plain walk over whole texts, tokenized in one piece."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import documents, texts
from tributary.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(text):
    """Groups, links and token counts of one text by comparing all token ranges in order."""
    whole = " " + (text or "")
    ranges = []
    for side in (alignment.byte_level(FILES[0]), alignment.sentence_pieces(FILES[1])):
        ids, at, found = side.encode([whole])[0] if text else [], 0, []
        for i in ids:
            found.append((at, at + len(side.pieces[i]), i))
            at += len(side.pieces[i])
        if b"".join(side.pieces[i] for i in ids) != whole.encode():
            return 0, 0, "", []
        ranges.append(found)
    a, b = ranges
    cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
    groups = ";".join("|".join(",".join(str(i) for s, e, i in side if low <= s < high) for side in ranges) for low, high in zip([0, *cuts], cuts))
    links, k = [], 0
    for s, e, i in a:
        while b[k][1] <= s:
            k += 1
        links += [(i, j) for x, y, j in b[k: k + 60] if x < e and y > s]
    return len(a), len(b), groups, links


def test_alignment_equals_a_walk_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    odd = ["a  b   c ", " lead", "tab\tand\n\n new  \n line ", "no break  space 　wide  em", "▁ piece sign", "<|endoftext|> </s> <s>", "é ﬁ 😀 नमस्ते",
           "\x00nul \x1f unit", " ", "   ", "\n  b", "word's don't 123 4567 ", "\r\n dos \r\n", "x" * 300 + " " + "é" * 200]
    rows = texts() + [(50 + i, t, "a") for i, t in enumerate(odd)] + [(50, odd[0], "a")]
    got = alignment.align_tokens(documents(spark, rows), *FILES).collect()
    wanted = [(i, *plain(t)) for i, t, _ in rows]
    held = Counter(pair for *_, links in wanted for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = [(i, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links), groups,
                 sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links)) for i, n_a, n_b, groups, links in wanted]
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, expected))


def test_an_empty_table_and_digests(spark):
    assert alignment.align_tokens(documents(spark, []), *FILES).count() == 0
    got = alignment.align_tokens(documents(spark, [(None, "one two", "a"), (1, None, "a")]), *FILES, kept_groups=lambda g: F.length(g)).collect()
    assert {(r.doc_id, r.n_groups, r.groups > 0) for r in got} == {(None, 2, True), (1, 0, False)}
