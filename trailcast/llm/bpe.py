"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Encoding is a streaming transducer with bounded lookahead.  Merges can only change how
the start of a text is cut as long as new bytes arrive close to it; how close follows
from the merge list.  So a run of letters of any length is merged in a small window,
and a token is emitted once as many bytes stand behind it as could still change it.
Decoding feeds token bytes to an incremental UTF-8 decoder, which keeps the
unfinished character between steps.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex as TokenizerPattern
from tokenizers import pre_tokenizers

from trailcast.session import ship_package

WINDOW = 1024  # bytes merged at a time beyond the lookahead
REMEMBERED = 1 << 19  # words whose ids each task keeps
GROUP = 1 << 21  # characters of text encoded together
STEP = 1 << 16  # ids decoded at a time

# How texts are cut before merging: contractions, words, numbers and signs, each with
# the space before it, and white space.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
# A space between other white space belongs to a longer piece.
_WIDE_SPACE = re.compile(r"\s (?:\s|\Z)")


def piece_patterns() -> tuple[str, str]:
    """The cutting pattern for texts of 16-bit characters, and for all texts.

    Which characters are letters, numbers or white space depends on the Unicode version, so
    the tokenizers library is asked once for all characters.
    """
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    narrow, wide = {}, {}
    for name, kind in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+")):
        runs = pre_tokenizers.Split(TokenizerPattern(kind), "removed", invert=True).pre_tokenize_str(characters)
        ranges = [(ord(run[0]), ord(run[-1])) for run, _ in runs]
        write = lambda some: "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in some)
        narrow[name], wide[name] = write(r for r in ranges if r[0] < 0x10000), write(ranges)
    return _PIECES.format(**narrow), _PIECES.format(**wide)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes behind a token after which no further text can change it.

    New text changes a cut only through a chain of merges, each learned after the last:
    one takes the left token that the next needed as the start of its right one.  The
    longest such chain, in bytes, bounds the reach.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        behind = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), len(left) + behind)
    return max(reach.values(), default=0)


class BytePairCodec:
    """Encodes texts to ids and back; built from the content of a ``tokenizers`` JSON file."""

    def __init__(self, content: str, patterns: tuple[str, str]):
        spec = json.loads(content)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        merges = [tuple(map(to_bytes, m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        self.bytes_of = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.narrow, self.wide = map(re.compile, patterns)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.id_of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.size_of = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, b in self.bytes_of.items():
            self.size_of[i] = len(b)
        # merges as sorted pairs of ids, each with its rank and the id it makes
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.made = np.array([ids[a + b] for a, b in merges])
        self.words: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of neighbours; the number of merges if there is none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_of[at], len(self.pairs))

    def merge(self, windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all windows, each taken by itself, and the window every id belongs to.

        Every round merges the earliest learned pair of each window, the leftmost of equals.
        """
        never = len(self.pairs)
        ids = self.id_of_byte[np.frombuffer(b"".join(windows), np.uint8)]
        owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
        done = []
        ranks = np.full(len(ids), never)
        ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(ids[:-1], ids[1:]), never)
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(ids))
            best = np.repeat(best, sizes)
            over = best == never
            if over.any():
                done.append((owner[over], ids[over]))
                open_ = ~over
                ids, owner, ranks, best = ids[open_], owner[open_], ranks[open_], best[open_]
                if not len(ids):
                    break
            at = np.flatnonzero(ranks == best)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            ids[at] = self.made[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))  # places after the right halves are gone
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (right > left) & (owner[left] == owner[right])
                ranks[left] = np.where(joined, self._ranks(ids[left], ids[right]), never)
        owners = np.concatenate([o for o, _ in done]) if done else owner
        order = np.argsort(owners, kind="stable")
        return np.concatenate([i for _, i in done])[order] if done else ids, owners[order]

    def stream(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece, from a window that moves over it.

        A token leaves its window once it is stable, that is, followed by ``lookahead`` bytes
        or by the end of the piece.
        """
        out = [b""] * len(pieces)
        at = dict.fromkeys((i for i, piece in enumerate(pieces) if piece), 0)
        while at:
            own = list(at)
            windows = [pieces[i][at[i]:at[i] + self.lookahead + WINDOW] for i in own]
            ids, owner = self.merge(windows)
            bounds = np.searchsorted(owner, np.arange(len(own) + 1))
            ends = np.append(0, np.cumsum(self.size_of[ids]))
            packed = ids.astype("<u4").tobytes()
            for i, window, a, b in zip(own, windows, bounds[:-1].tolist(), bounds[1:].tolist()):
                if at[i] + len(window) < len(pieces[i]):
                    stable = ends[a] + len(window) - self.lookahead
                    b = int(np.searchsorted(ends, stable, "right")) - 1
                    at[i] += int(ends[b] - ends[a])
                else:
                    del at[i]
                out[i] += packed[4 * a:4 * b]
        return out

    def _cut(self, text: str) -> list[str]:
        """The text in words; no piece spans two of them."""
        if _WIDE_SPACE.search(text):
            return self.wide.findall(text)
        first, *rest = text.split(" ")  # every space starts a piece
        return [first, *[" " + word for word in rest]]

    def _pieces(self, word: str) -> list[str]:
        return (self.narrow if word.isascii() or max(word) < "\U00010000" else self.wide).findall(word)

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids; those that fit in a window are merged together."""
        pieces, firsts, short = [], [0], []
        for word in words:
            if len(word) * 4 > WINDOW:
                self.words[word] = b"".join(self.stream([p.encode() for p in self._pieces(word)]))
            else:
                pieces += self._pieces(word)
                firsts.append(len(pieces))
                short.append(word)
        ids, owner = self.merge([piece.encode() for piece in pieces])
        bounds = (4 * np.searchsorted(owner, firsts)).tolist()
        packed = ids.astype("<u4").tobytes()
        self.words.update(zip(short, [packed[a:b] for a, b in zip(bounds, bounds[1:])]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text, little-endian unsigned 32-bit integers; none for null."""
        cut = []
        for text in texts:
            parts = self.specials.split(text) if text and self.specials else [text or ""]
            cut.append([word for part in parts for word in ([part] if part in self.special else self._cut(part))])
        if len(self.words) > REMEMBERED:
            self.words = {}
        self.words |= {"": b""} | {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self._learn(list(set().union(*cut) - self.words.keys()))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; bytes that form no character become U+FFFD."""
        numbers = np.frombuffer(ids or b"", "<u4")
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [machine.decode(b"".join(map(self.bytes_of.__getitem__, numbers[i:i + STEP].tolist())))
                 for i in range(0, len(numbers), STEP)]
        return "".join([*parts, machine.decode(b"", True)])


def _groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about ``GROUP`` characters; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        group.append(text)
        size += len(text or "")
        if size >= GROUP:
            yield group
            group, size = [], 0
    yield group


class Tokenizer:
    """Column functions over one tokenizer file, which the driver reads and broadcasts.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``.
    """

    def __init__(self, df: DataFrame, path: str | None = None):
        ship_package(df.sparkSession)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        with open(path, encoding="utf-8") as f:
            self._shared = df.sparkSession.sparkContext.broadcast((f.read(), piece_patterns()))

    def encode(self, text: str = "text") -> Column:
        """Column of packed ids, the layout of token files: little-endian unsigned 32-bit."""
        shared = self._shared

        @F.arrow_udf("binary")
        def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = BytePairCodec(*shared.value)
            for batch in texts:
                yield pa.array([ids for group in _groups(batch) for ids in codec.encode(group)], pa.binary())

        return ids(F.col(text))

    def decode(self, ids: str = "ids") -> Column:
        """Column of texts from packed ids; null gives an empty text."""
        shared = self._shared

        @F.arrow_udf("string")
        def texts(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = BytePairCodec(*shared.value)
            for batch in packed:
                yield pa.array([codec.decode(b.as_py()) for b in batch], pa.string())

        return texts(F.col(ids))


def token_count(ids: str = "ids") -> Column:
    """Number of packed ids."""
    return (F.length(ids) / 4).cast("long")
