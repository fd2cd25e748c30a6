"""Aligns the tokens of two tokenizers over the same texts.

Tokens are byte ranges. Sorted by start, with the furthest end so far beside
them, they fall into groups wherever a token starts where everything before it
has ended: the shortest stretches that both tokenizers cut out whole. Within a
group, tokens whose ranges overlap are linked.

Both tokenizers cut a text before a space that follows a visible character, so
the parts between such places, mostly words, are encoded and aligned once and
remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loancast.llm.pieces import shared_file
from loancast.llm.scratch import saved, with_small_batches

# A part starts with a space and ends before the next one that follows a visible character.
PARTS = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*").findall
# Distinct parts that a task remembers before it starts anew, and the characters it aligns at a time.
REMEMBERED = 1 << 18
CHUNK_CHARS = 1 << 20

LINK = "struct<a: int, b: int, n: bigint>"
ALIGNED = f"struct<n_a: bigint, n_b: bigint, n_groups: bigint, groups: string, links: array<{LINK}>>"
NOT_GIVEN_BACK = -1
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE tokenizer file: ids of a text, and the bytes of every id."""

    # The words that byte-level pre-tokenizers cut.
    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        value = byte_characters()
        ranks = {bytes(value[c] for c in token): i for token, i in vocabulary.items()}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.encoding = tiktoken.Encoding(path, pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> list[int]:
        """Ids of the parts, one after another; only the last may end in white space, which a next part would change."""
        return self.encoding.encode_ordinary("".join(parts))

    @staticmethod
    def check(path: str) -> None:
        """Raise unless merging by id gives the file's own ids.

        That holds if merges are listed by the id they make, and every entry
        is made from its own characters: then no other pair can make it first.
        """
        tokenizer = Tokenizer.from_file(path)
        model = json.loads(tokenizer.to_str())["model"]
        made = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        whole = all([t.id for t in tokenizer.model.tokenize(token)] == [i] for token, i in model["vocab"].items())
        if made != sorted(made) or not whole:
            raise ValueError(f"{os.path.basename(path)} cannot be encoded by rank")


class PieceTokens:
    """A SentencePiece model file: ids of parts of a text, and the bytes of every id."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(BYTE_PIECE.fullmatch(p)[1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # The model puts a space before a text, but not before an empty one.
        self.space = self.model.encode("x ")[len(self.model.encode("x")) :]

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part, which starts with the space that the model would add."""
        return [ids or self.space for ids in self.model.encode([part[1:] for part in parts], num_threads=1)]


def coalesced(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each A token and of each B token, numbered from 0.

    Tokens are given by their ends and each starts where the one before it ends.
    """
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reached[:-1]]))
    return group[: len(a_ends)], group[len(a_ends) :]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the A and the B token of every pair whose byte ranges overlap, by A token."""
    a_starts, b_starts = np.concatenate([[0], a_ends[:-1]]), np.concatenate([[0], b_ends[:-1]])
    first = np.searchsorted(b_ends, a_starts, "right")
    number = np.searchsorted(b_starts, a_ends, "left") - first
    return np.repeat(np.arange(len(a_ends)), number), ranges(first, number)


def ranges(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``number[i]`` of them, for each i in turn."""
    return np.arange(number.sum()) + np.repeat(first - np.cumsum(number) + number, number)


class Aligner:
    """Aligns texts, with each distinct part aligned once."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        self.names = list(map(str, range(max(len(self.a.bytes), len(self.b.bytes)))))
        self.a_sizes, self.b_sizes = [np.array(list(map(len, side.bytes)), np.int64) for side in (self.a, self.b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per part: A tokens, B tokens, groups, links.
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Remember new parts, of which only the last may end in white space."""
        a, b_ids = np.array(self.a.encode(parts), np.int64), self.b.encode(parts)
        b = np.fromiter(chain.from_iterable(b_ids), np.int64)
        text = "".join(parts).encode()
        if text != b"".join(map(self.b.bytes.__getitem__, b.tolist())):
            # Texts with such a part have no tokens.
            good = [part for part, ids in zip(parts, b_ids) if part.encode() == b"".join(map(self.b.bytes.__getitem__, ids))]
            self.known.update(dict.fromkeys(set(parts).difference(good), NOT_GIVEN_BACK))
            return self._learn(good) if good else None
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_group, b_group = coalesced(a_ends, b_ends)
        a_link, b_link = overlaps(a_ends, b_ends)
        # Both tokenizers cut between parts, so each part is some whole groups.
        n_b = np.array(list(map(len, b_ids)))
        last_b = np.cumsum(n_b) - 1
        n_a = np.diff(np.searchsorted(a_ends, b_ends[last_b]) + 1, prepend=0)
        last_group = b_group[last_b]
        links = np.diff(np.searchsorted(b_link, last_b, "right"), prepend=0)
        texts = self._texts(a, a_group, b, b_group)
        cuts = (last_group + 1).tolist()
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts))))
        self.groups += [texts[i] if j == i + 1 else ";".join(texts[i:j]) for i, j in zip([0, *cuts], cuts)]
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, np.diff(last_group, prepend=-1), links], axis=1)])
        self.pairs = np.concatenate([self.pairs, a[a_link] * len(self.b_sizes) + b[b_link]])

    def _texts(self, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> list[str]:
        """Each group as its A ids, a bar and its B ids."""
        sides = []
        for ids, group in ((a, a_group), (b, b_group)):
            names, ends = list(map(self.names.__getitem__, ids.tolist())), np.cumsum(np.bincount(group)).tolist()
            sides.append([names[i] if j == i + 1 else ",".join(names[i:j]) for i, j in zip([0, *ends], ends)])
        return list(map("|".join, zip(*sides)))

    def align(self, texts: list[str]) -> pa.StructArray:
        """The ``ALIGNED`` value of each text."""
        parts = [PARTS(" " + text) if text else [] for text in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        new = set(chain.from_iterable(parts)).difference(self.known)
        ending = [part for part in new if part[-1].isspace()]
        for some in (list(new.difference(ending)), *([part] for part in ending)):
            if some:
                self._learn(some)
        places = [list(map(self.known.__getitem__, some)) for some in parts]
        places = [[] if NOT_GIVEN_BACK in some else some for some in places]
        groups = [";".join(map(self.groups.__getitem__, some)) for some in places]
        text_of = np.repeat(np.arange(len(texts)), list(map(len, places)))
        place = np.fromiter(chain.from_iterable(places), np.int64, len(text_of))
        counts = [np.bincount(text_of, column, len(texts)).astype(np.int64) for column in self.counts[place].T[:3]]
        number = self.counts[place, 3]
        first = np.concatenate([[0], np.cumsum(self.counts[:, 3])])[place]
        width = len(self.a_sizes) * len(self.b_sizes)
        pairs, n = np.unique(np.repeat(text_of, number) * width + self.pairs[ranges(first, number)], return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * width).astype(np.int32)
        a, b = np.divmod(pairs % width, len(self.b_sizes))
        links = pa.StructArray.from_arrays([pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(n.astype(np.int64))], ["a", "b", "n"])
        return pa.StructArray.from_arrays([*map(pa.array, counts), pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, links)], ["n_a", "n_b", "n_groups", "groups", "links"])


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(a_path, b_path)


def some_at_a_time(texts: pa.Array) -> Iterator[list[str]]:
    some, chars = [], 0
    for text in texts.to_pylist():
        if some and chars + len(text or "") > CHUNK_CHARS:
            yield some
            some, chars = [], 0
        some.append(text or "")
        chars += len(text or "")
    if some:
        yield some


def aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``docs`` with its texts' tokens by two tokenizers aligned, in place of any columns of these names.

    ``a_path`` is a byte-level BPE tokenizer file, ``b_path`` a SentencePiece
    model. Both read the text with a space before it. ``groups`` lists the
    shortest stretches that both cut out whole: ids of A, a bar, ids of B, with
    commas within and semicolons between. ``links`` counts the pairs of ids
    whose tokens overlap. Texts that are null, empty or not given back by either
    tokenizer have no tokens: no groups, no links and zero counts.
    """
    ByteTokens.check(a_path)
    a_name, b_name = shared_file(docs, a_path), shared_file(docs, b_path)

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _aligner(SparkFiles.get(a_name), SparkFiles.get(b_name))
        for texts in batches:
            for some in some_at_a_time(texts):
                yield aligner.align(some)
        # The worker lives on; its next task may need the memory for something else.
        aligner.forget()

    docs = with_small_batches(docs)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_a", "n_b", "n_groups", "groups", "links")]
    return docs.select(*kept, F.inline(F.array(align("text"))))


def with_link_counts(aligned_docs: DataFrame) -> DataFrame:
    """``aligned_docs`` with ``n_links``, ``n_best`` and ``count_sum`` instead of ``links``.

    A pair of ids counts as often as tokens with these ids are linked in all
    texts. ``n_best`` are the text's links to the A id that its B id is most
    often linked with (ties included), ``count_sum`` adds up the counts of the
    text's links.

    The counts are saved first: the planner then knows their size, and sends
    them to every task only if they are small.
    """
    docs = saved(aligned_docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "aligned")
    links = docs.select("row", F.inline("doc.links"))
    counts = saved(links.groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    ranked = saved(counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "ranked-links")
    totals = links.join(ranked, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    names = ("n_links", "n_best", "count_sum")
    kept = [F.col(f"doc.`{c}`") for c in aligned_docs.columns if c not in ("links", *names)]
    return docs.join(totals, "row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in names])
