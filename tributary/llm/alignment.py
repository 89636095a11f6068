"""Which tokens of two tokenizers cover the same bytes of a text.

One tokenizer is a byte-level BPE (side A), the other a sentencepiece model (side B), which puts
a space before each text; A gets the same space. Tokens of both sides are ranges of the same bytes.
For each token start an as-of merge finds the token of the other side that covers it. Both
directions together give all pairs of overlapping tokens.

A text is cut before single spaces, where neither tokenizer ever joins what stands on both sides.
Each distinct cut is tokenized once a block, common ones once a worker.

How many documents link two ids is counted over blocks of documents: each block names its pairs
once and looks them up once, however many of its documents hold them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tributary.llm.storage import stored
from tributary.llm.words import text_blocks

BLOCK_BYTES = 1 << 20
#: Bytes that a white-space character can begin with. No cut is made before one.
_SPACE_STARTS = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])

#: A worker keeps the tokens of so many cuts from block to block.
KEPT_CUTS = 250_000


class Side:
    """One tokenizer: ids of many texts at once, and the bytes of each id."""

    def __init__(self, encode, pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.lengths = np.array([len(p) for p in pieces], np.int32)

    def tokens(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, how many each cut has, and whether their bytes are the cut's."""
        found = self.encode(cuts)
        exact = [b"".join([self.pieces[i] for i in ids]) == cut.encode() for ids, cut in zip(found, cuts)]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64), np.array(exact, bool)


class Cuts:
    """Tokens of cuts on both sides."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.rows: dict[str, int] = {}
        self.tokens = [side.tokens([]) for side in (a, b)]

    def find(self, cuts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """The row of each cut in both sides' ids, counts and exactness."""
        new = [c for c in cuts if c not in self.rows]
        rows = self.rows | dict(zip(new, count(len(self.rows))))
        tokens = [tuple(map(np.concatenate, zip(old, side.tokens(new)))) for old, side in zip(self.tokens, (self.a, self.b))]
        if len(rows) <= KEPT_CUTS:
            self.rows, self.tokens = rows, tokens
        return np.fromiter(map(rows.__getitem__, cuts), np.int64, len(cuts)), tokens


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def byte_level(path: str) -> Side:
    """A tokenizer file of a byte-level BPE; special tokens inside texts are plain text."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a task on each core
    model, letters = Tokenizer.from_file(path), byte_alphabet()
    model.encode_special_tokens = True
    pieces = [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]
    return Side(lambda cuts: [x.ids for x in model.encode_batch_fast(cuts, add_special_tokens=False)],
                [bytes(letters[c] for c in p) if all(c in letters for c in p) else p.encode() for p in pieces])


@lru_cache(maxsize=4)
def known_cuts(byte_level_file: str, pieces_file: str) -> Cuts:
    return Cuts(byte_level(byte_level_file), sentence_pieces(pieces_file))


@lru_cache(maxsize=4)
def sentence_pieces(path: str) -> Side:
    """A sentencepiece model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    return Side(lambda cuts: model.encode([c[1:] for c in cuts], num_threads=1), pieces)


def cut_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the cuts of all texts begin: at each text, and at each single space before a word."""
    starts = np.zeros(len(data) + 1, bool)
    starts[1: len(data) - 1] = (data[1:-1] == 32) & (data[:-2] != 32) & ~_SPACE_STARTS[data[2:]]
    starts[offsets] = True
    return np.flatnonzero(starts)


def of_ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after another."""
    return np.arange(counts.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)


def covering(starts: np.ndarray, others: np.ndarray, text: np.ndarray, other_text: np.ndarray) -> np.ndarray:
    """For each token start, the number of the other side's token of the same text that covers it."""
    left = pd.DataFrame({"at": starts, "text": text}, copy=False)
    right = pd.DataFrame({"at": others, "text": other_text, "token": np.arange(len(others))}, copy=False)
    return pd.merge_asof(left, right, on="at", by="text")["token"].to_numpy(np.int64)


def numerals(n: int, before: str) -> np.ndarray:
    """The numbers below ``n`` after a separator, as rows of bytes; zeros fill up short ones."""
    return np.array([f"{before}{i}" for i in range(n)], "S8").view(np.uint8).reshape(n, 8)


@lru_cache(maxsize=4)
def written_ids(n_a: int, n_b: int) -> np.ndarray:
    """Ids of A after nothing, ``;`` and ``,``, then ids of B after ``|`` and ``,``."""
    return np.concatenate([numerals(n_a, ""), numerals(n_a, ";"), numerals(n_a, ","), numerals(n_b, "|"), numerals(n_b, ",")])


def align_block(data: np.ndarray, offsets: np.ndarray, known: Cuts) -> dict[str, np.ndarray]:
    """Align texts that each begin with the added space: numbers of each text, its groups, and its pairs of ids.

    Pairs are places in ``pairs``, with how often the text links them; ``documents`` says how many texts do.
    """
    a, b, n = known.a, known.b, len(offsets) - 1
    starts = cut_starts(data, offsets)
    cuts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
    row_of, tokens = known.find(cuts.dictionary.to_pylist())
    code, text, fits = row_of[cuts.indices.to_numpy()], np.searchsorted(offsets, starts[:-1], "right") - 1, np.diff(offsets) > 1
    for _, _, exact in tokens:
        fits[text[~exact[code]]] = False
    code, text = code[fits[text]], text[fits[text]]

    ids, at, of = [], [], []
    for side, (found, counts, _) in zip((a, b), tokens):
        first = np.cumsum(counts) - counts
        ids.append(found[of_ranges(first[code], counts[code])])
        ends = np.cumsum(side.lengths[ids[-1]], dtype=np.int64)
        at.append(ends - side.lengths[ids[-1]])
        of.append(np.repeat(text, counts[code]))
    b_of_a, a_of_b = covering(at[0], at[1], of[0], of[1]), covering(at[1], at[0], of[1], of[0])
    shared_a, shared_b = at[1][b_of_a] == at[0], at[0][a_of_b] == at[1]        # both sides begin a token here

    # The links: every A token with the B token at its start, every other B token with the A token at its start.
    rest, n_pairs = np.flatnonzero(~shared_b), len(a.pieces) * len(b.pieces)
    pair = np.concatenate([ids[0] * len(b.pieces) + ids[1][b_of_a], ids[0][a_of_b[rest]] * len(b.pieces) + ids[1][rest]])
    linked = np.concatenate([of[0], of[1][rest]])
    keys = np.sort(linked * n_pairs + pair)
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    pairs, held, documents = np.unique(keys[new] % n_pairs, return_inverse=True, return_counts=True)

    # Groups are written as A's ids, then B's; a token's place follows from how many of the other side come first.
    group_a, group_b = np.cumsum(shared_a) - 1, np.cumsum(shared_b) - 1
    first_a, first_b = np.append(np.flatnonzero(shared_a), len(ids[0])), np.append(np.flatnonzero(shared_b), len(ids[1]))
    begins = np.diff(of[0], prepend=-1) > 0
    row = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    row[np.arange(len(ids[0])) + first_b[group_a]] = ids[0] + np.where(begins, 0, np.where(shared_a, 1, 2)) * len(a.pieces)
    row[np.arange(len(ids[1])) + first_a[group_b + 1]] = ids[1] + 3 * len(a.pieces) + np.where(shared_b, 0, len(b.pieces))
    letters = written_ids(len(a.pieces), len(b.pieces))[row]
    n_a, n_b = np.bincount(of[0], minlength=n), np.bincount(of[1], minlength=n)
    ends = np.append(0, np.cumsum(np.count_nonzero(letters, axis=1)))
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(of[0][shared_a], minlength=n), "n_links": np.bincount(linked, minlength=n),
            "letters": letters[letters != 0], "ends": ends[np.cumsum(n_a + n_b)],
            "held": held, "times": np.diff(np.append(new, len(keys))), "held_ends": np.searchsorted(keys[new] // n_pairs, np.arange(n), "right"),
            "pairs": pairs, "documents": documents}


def aligned_blocks(documents: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """One row per document: its alignment, its block, and on each block's first row the block's pairs of ids."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_cuts(byte_level_file, pieces_file)
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                n = len(offsets) - 1
                found = align_block(np.insert(data, offsets[:-1], 32), offsets + np.arange(n + 1), known)
                groups = pa.StringArray.from_buffers(n, pa.py_buffer(np.append(0, found["ends"]).astype(np.int32)), pa.py_buffer(found["letters"]))
                once = lambda values: pa.array([values] + [None] * (n - 1), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                     groups, pa.array([uuid.uuid4().hex] * n), lists(found["held"], found["held_ends"]), lists(found["times"], found["held_ends"]),
                     once(found["pairs"]), once(found["documents"])],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "held", "times", "pairs", "documents"])

    return documents.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, block string, "
               "held array<int>, times array<int>, pairs array<long>, documents array<long>")


def align_tokens(documents: DataFrame, byte_level_file: str, pieces_file: str,
                 kept_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align both tokenizers on every text of (doc_id, text, ...), one row per document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping pairs of tokens), groups, n_best and
    count_sum. Both sides end together at the end of a group; ``groups`` lists the ids of each, as in
    ``a1,a2|b1;a3|b2,b3``, and is stored as ``kept_groups`` makes it, for instance as a digest. The count of two ids
    is the number of documents that link them. count_sum adds it up over the links; n_best is the number of
    links whose count no other partner of their A id exceeds.

    NULL and empty texts, and those whose tokens don't give back their bytes, have no tokens: zeros and ''. A
    document is aligned in one piece, so a task needs memory for its longest text, about 60 bytes for each of its own.
    Repeated rows count like any documents. Other columns are ignored.
    """
    found = aligned_blocks(documents, byte_level_file, pieces_file)
    found = stored(found.withColumn("groups", kept_groups(F.col("groups"))), "aligned", "zstd")
    kinds = {f.name: f.dataType.simpleString() for f in found.schema}
    named = found.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p"))
    named = named.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    ids_b = len(sentence_pieces(pieces_file).pieces)
    totals = named.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.floor(F.col("pair") / ids_b))
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    totals = stored(totals.join(most, "a").select("pair", "total", (F.col("total") == F.col("most")).alias("best")), "linked-ids")

    def add_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        place, total, best = (totals[c].to_numpy() for c in ("place", "total", "best"))
        by_place = np.zeros((2, len(place)), np.int64)
        by_place[:, place] = best, total
        held, times = (texts[c].combine_chunks() for c in ("held", "times"))
        sums = [np.append(0, np.cumsum(values[held.flatten().to_numpy()] * times.flatten().to_numpy())) for values in by_place]
        ends = np.append(0, np.cumsum(held.value_lengths().to_numpy()))
        columns = {c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")}
        return pa.table(columns | {c: np.diff(s[ends]) for c, s in zip(("n_best", "count_sum"), sums)})

    looked_up = named.join(totals, "pair").select(F.col("block").alias("looked_up"), "place", "total", "best")
    return (found.drop("pairs", "documents").groupBy("block").cogroup(looked_up.groupBy("looked_up")).applyInArrow(
        add_up, f"doc_id {kinds['doc_id']}, n_a long, n_b long, n_groups long, n_links long, groups {kinds['groups']}, n_best long, count_sum long"))
