"""SentencePiece BPE: texts to piece ids in vectorised merge rounds, and back.

All distinct words of a batch lie one after another in flat arrays. Each round finds every word's
pair of best score, merges it leftmost first wherever it occurs, and closes the gaps, until no pair of
neighbours forms a piece.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockflow.llm.common import table

#: What a space becomes. A word starts with it, and no piece holds it after another character.
SPACE = "▁"
#: Distinct words after which a task forgets those that it has not met for as many again.
REMEMBERED = 80_000
#: Characters of text that are split into words at once, and words that are merged at once.
AT_ONCE, MERGED = 300_000, 10_000
NONE = np.iinfo(np.int32).max


def keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class Pieces:
    """The vocabulary of a BPE model with byte fallback, as arrays that merge rounds look up.

    Symbols are piece ids; a character without a piece is a symbol beyond them and ends as bytes.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = [i for i in range(self.size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
        ids = {n: i for i, n in enumerate(names) if i not in {*special, *self.byte_ids.tolist()}}

        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for n, i in ids.items():
            if len(n) == 1:
                self.of_char[ord(n)] = i
        # equal scores share a rank: of these, the leftmost pair goes first
        self.rank = np.unique([-model.get_score(i) for i in range(self.size)], return_inverse=True)[1].astype(np.int32)
        halves = [(ids[n[:k]], ids[n[k:]], i) for n, i in ids.items() for k in range(1, len(n)) if n[:k] in ids and n[k:] in ids]
        left, right, merged = np.array(halves, np.int64).reshape(-1, 3).T
        order = np.argsort(keys(left, right))
        self.pair_keys, self.merged = keys(left, right)[order], merged[order].astype(np.int32)
        # pieces that may go on to merge before others of their own rank do
        self.hasty = np.zeros(self.size, bool)
        for half in (left, right):
            self.hasty[half[self.rank[merged] <= self.rank[half]]] = True
        # characters that never stand side by side in a piece part a word for good
        beside = {(n[k], n[k + 1]) for n in ids for k in range(len(n) - 1)}
        self.beside = np.unique([int(self.of_char[ord(a)]) << 32 | int(self.of_char[ord(b)]) for a, b in beside])

        joined = {c for n in ids if len(n) > 1 for c in n}
        alone = re.escape("".join(chr(c) for c in range(128) if chr(c) not in joined | {" "}))
        # a long run of spaces falls into pieces of the longest kind from the left; cut it beforehand
        longest = max((len(n) for n in ids if set(n) == {SPACE}), default=1)
        run = self.encode([SPACE * (2 * longest + 1)])[0]
        cut = run == b"".join(ids[SPACE * n].to_bytes(4, "little") for n in (longest, longest, 1))
        most = longest if cut else ""
        self.words = f"{SPACE}{{0,{most}}}[^{SPACE}{alone}]+|{SPACE}{{1,{most}}}|[{alone}]"

        self.bytes = [n.replace(SPACE, " ").encode() for n in names]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        for i in special:
            self.bytes[i] = b"" if model.is_control(i) else model.decode([i]).encode()
        self.starts = {i for n, i in ids.items() if n[0] == SPACE}
        self.silent = {i for i in special if model.is_control(i)}

        probe = "  Ａﬁ \t x  ☃́\r\n the end. "  # wide letter, ligature, odd spaces
        if SPACE + SPACE in "".join(n[1:] for n in ids if n.strip(SPACE)) or self.ids_of(probe) != model.encode(probe):
            raise ValueError(f"{model_file} is no BPE model with byte fallback that leaves texts as they are")

    def ids_of(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.encode(self.split(text))), np.int32).tolist()

    def split(self, text: str) -> list[str]:
        """Parts of a text that are encoded one by one; joined they give its pieces' text."""
        return re.findall(self.words, SPACE + text.replace(" ", SPACE)) if text else []

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        if not len(self.pair_keys):
            return np.full(len(left), -1, np.int32)
        wanted = keys(left, right)
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.merged[at], -1)

    def ranks(self, merged: np.ndarray) -> np.ndarray:
        return np.where(merged >= 0, self.rank[merged], NONE)

    def encode(self, words: Iterable[str]) -> list[bytes]:
        """Ids of each word as 32-bit little-endian integers."""
        words = list(words)
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts = np.zeros(len(symbols) + 1, bool)
        starts[np.cumsum(lengths) - lengths] = True
        starts[1:-1] |= ~np.isin(keys(symbols[:-1], symbols[1:]), self.beside)
        done = self.merge_rounds(symbols, starts[:-1])

        kept = done >= 0
        ends = np.concatenate([[0], np.cumsum(kept)])[np.cumsum(lengths)]
        ids = done[kept]
        if len(ids) and ids.max() >= self.size:
            unknown = np.flatnonzero(ids >= self.size)
            spelled = [chr(s - self.size).encode() for s in ids[unknown].tolist()]
            widths = np.ones(len(ids), np.int64)
            widths[unknown] = [len(s) for s in spelled]
            ends = np.concatenate([[0], np.cumsum(widths)])[ends]
            in_bytes = np.repeat(ids >= self.size, widths)
            ids = np.repeat(ids, widths)
            ids[in_bytes] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        raw, ends = ids.astype("<i4").tobytes(), (4 * ends).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def merge_rounds(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merge within the parts that begin at ``starts``: at each place the piece that starts there, or -1."""
        done = np.full(len(symbols), -1, np.int32)
        place = np.arange(len(symbols))
        pair = np.full(len(symbols), -1, np.int32)  # what a symbol and the next one of its part form
        inner = np.flatnonzero(~starts[1:])
        pair[inner] = self.merge(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(starts)
            part = np.cumsum(starts) - 1
            rank = self.ranks(pair)
            best = np.minimum.reduceat(rank, first)
            live = (best < NONE)[part]
            if not live.all():
                done[place[~live]] = symbols[~live]
                symbols, starts, place, pair = symbols[live], starts[live], place[live], pair[live]
                continue
            at = np.flatnonzero(rank == best[part])
            # neighbouring pairs share a symbol: take every other one from the left
            lead = np.concatenate([[True], np.diff(at) > 1])
            run = np.maximum.accumulate(np.where(lead, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            # a merge that lets a pair of equal or better rank arise is the last one of its part in this round
            new = pair[at]
            upset = self.hasty[new]
            if upset.any():
                before = np.where(starts[at], -1, symbols[at - 1])
                follows = np.flatnonzero(np.diff(at) == 2) + 1
                follows = follows[~starts[at[follows]]]
                before[follows] = new[follows - 1]
                after = np.append(symbols, [-1, -1])[at + 2]
                after[np.append(starts, [True, True])[at + 2]] = -1
                before, after, piece = before[upset], after[upset], new[upset]
                next_rank = np.minimum(self.ranks(self.merge(before, piece)), self.ranks(self.merge(piece, after)))
                upset[upset] = next_rank <= rank[at][upset]
                earlier = np.cumsum(upset) - upset
                head = np.concatenate([[True], np.diff(part[at]) > 0])
                base = earlier[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]
                at, new = at[earlier == base], new[earlier == base]
            symbols[at] = new
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # each merge before it closed one gap
            symbols, starts, place, pair = symbols[keep], starts[keep], place[keep], pair[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            last = np.append(starts[1:], True)[changed]
            pair[changed[last]] = -1
            changed = changed[~last]
            pair[changed] = self.merge(symbols[changed], symbols[changed + 1])
        return done

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space put before it. Bytes that are no UTF-8 become U+FFFD."""
        raw = b"".join(map(self.bytes.__getitem__, ids))
        head = next((i for i in ids if i not in self.silent), None)
        return raw[1 if head in self.starts else 0:].decode(errors="one-by-one")


def replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in order, a few at a time so that their words fit into memory."""
    some, size = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= AT_ONCE:
            yield some
            some, size = [], 0
    yield some


def encode(text: Column, pieces: Pieces) -> Column:
    """Piece ids of a string column, without begin or end ids. A null text counts as empty and has none."""
    @F.arrow_udf("array<int>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, bytes] = {}
        earlier: dict[str, bytes] = {}
        for batch in batches:
            ids, sizes = [], [0]
            for texts in slices(batch):
                words = [pieces.split(t) for t in texts]
                if len(known) > REMEMBERED:
                    known, earlier = {}, known
                new = set().union(*words).difference(known)
                known.update((w, earlier[w]) for w in new.intersection(earlier))
                new = list(new.difference(earlier))
                for i in range(0, len(new), MERGED):
                    known.update(zip(new[i: i + MERGED], pieces.encode(new[i: i + MERGED])))
                for w in words:
                    ids.append(b"".join(map(known.__getitem__, w)))
                    sizes.append(len(ids[-1]) // 4)
            offsets = pa.array(np.cumsum(sizes), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return of_texts(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The texts of piece ids; no ids, or null, give an empty text."""
    @F.arrow_udf("string")
    def of_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codecs.register_error("one-by-one", replace_byte)
        for batch in batches:
            yield pa.array([pieces.decode(i.values.to_numpy().tolist() if i.is_valid else []) for i in batch], pa.string())

    return of_ids(ids)


def piece_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of pieces and digests of both.

    ``model_file`` defaults to the BPE model in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = Pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", encode(F.col("text"), pieces).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), pieces), 256).alias("decoded_sha256"),
    )
