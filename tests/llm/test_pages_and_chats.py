"""WARC round trips and chat formatting. All pages and chat turns are made up for these tests."""

from __future__ import annotations

import gzip

from tributary.llm import chats, warc


def archived(spark, tmp_path, rows, **options):
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"), **options)
    return sorted((tuple(r) for r in warc.archived_pages(spark, str(tmp_path / "warc")).collect()), key=str)


def test_pages_come_back_whole_whatever_their_segments(spark, tmp_path):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n</p>é中" * 40
    rows = [(3, "http://a", tricky), (1, "http://b", "<p>x</p>"), (2, None, tricky), (4, "http://c\r\nX: y", None), (5, "u", ""), (6, "u", "é" * 9000),
            (6, "u", "é" * 9000), (None, "u", "last")]
    size = lambda t: len((t or "").encode())
    digest = lambda t: warc.base32_sha1((t or "").encode())
    wanted = [(str(i) if i else None, size(t), digest(t), "revisit" if to else "response", to)
              for (i, _, t), to in zip(rows, ("2", None, None, None, "4", None, "6", None))]
    assert archived(spark, tmp_path, rows, segment_bytes=700) == sorted(wanted, key=str)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    got = archived(spark, tmp_path, [(1, "u", "same"), (2, "u", "same"), (3, "u", "longer text"), (4, "u", "longer text")], min_revisit_bytes=5)
    assert [(r[0], r[3], r[4]) for r in got] == [("1", "response", None), ("2", "response", None), ("3", "response", None), ("4", "revisit", "3")]


def test_a_missing_segment_gives_no_payload(spark, tmp_path):
    folder = str(tmp_path / "warc")
    warc.write_archives(spark.createDataFrame([(1, "u", "long" * 500)], "page_id long, url string, html string"), folder, segment_bytes=300)
    records = warc.read_records(spark, folder)
    assert records.count() > 3
    assert warc.reassembled(records).first().block is not None
    assert warc.reassembled(records.where("segment <> 2")).first().block is None


def test_compressed_archives_and_broken_framing():
    plain = [warc.record([("WARC-Type", "response")], b"one"), warc.record([("WARC-Type", "response")], b"two")]
    packed = b"".join(gzip.compress(r + b"\r\n\r\n") for r in plain)
    assert [r[-1] for r in warc.parsed_records(packed)] == [b"one", b"two"]
    assert warc.unchunked(warc.chunked(b"a" * 20000)) == b"a" * 20000
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None


def test_only_maximal_conversations_stay(spark):
    turn = lambda c, *words: [(c, k, "user" if k % 2 == 0 else "assistant", w, "extra") for k, w in enumerate(words)]
    rows = (turn(1, "hi", "hello") + turn(2, "hi", "hello", "bye") + turn(3, "hi", "hello", "bye") + turn(4, "hi", "other") + turn(5, "hello")
            + turn(6, "hi") + turn(4, "hi") + [(None, 0, "user", "lost", "x"), (7, None, None, None, "x")])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chats.format_conversations(table).collect()}
    assert sorted(got) == [2, 4, 5, 7]
    assert got[4] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n")
    assert got[7] == (1, "<|im_start|>unknown\n<|im_end|>\n")
    assert chats.format_conversations(table.limit(0)).count() == 0
