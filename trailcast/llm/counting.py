"""Token counts of whole texts, by a transducer compiled from a tokenizer's pieces.

A text is cut into pieces the way byte-pair merging cuts it exactly if every two
neighbours, merged by themselves, stay as they are.  So the last token of each prefix
depends on few characters before it, and reading one character is one transition of a
deterministic transducer.  Each transition carries the number of tokens it adds.  States
are compiled when a text first needs them.

Long texts are read in chunks by separate tasks.  A chunk doesn't know where the last token
of the chunk before it ends, so its map gives the tokens for every possible entry.  Maps
compose in order, and a single path runs through all of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailcast.session import ship_package

CHUNK = 1 << 18  # characters that one task reads of a text
STATES = 3 << 16  # compiled states that are kept
WORDS, WORD = 1 << 19, 64  # words whose counts are kept, and their longest
PAIRS = 1 << 20  # judged pairs of pieces that are kept
SPACE = "▁"  # stands for a space in pieces
_SHARED = 256  # characters within which readings from different entries are compared

Span = tuple[int, int]  # start and end of a token


class State(dict):
    """Transitions by character, each the next state and the tokens it adds.

    ``live``: for every start from which a longer piece may still grow, its place among the
    pieces, the token before it and how many tokens fewer the text had there.  ``last``: the
    token that ends here; None if it can't join with anything, "" if no token can end here.
    """

    __slots__ = ("machine", "live", "last")

    def __init__(self, machine: TokenCounter, live: tuple, last: str | None):
        self.machine, self.live, self.last = machine, live, last

    def __missing__(self, char: str) -> tuple[State, int]:
        found = self[char] = self.machine.compile(self, char)
        return found


class Words(dict):
    """Token counts of words read before; long words are not kept."""

    def __init__(self, machine: TokenCounter):
        self.machine = machine

    def __missing__(self, word: str) -> int:
        found = self.machine.read(word)
        if len(word) <= WORD:
            if len(self) >= WORDS:
                self.clear()
            self[word] = found
        return found


class TokenCounter:
    """Counts tokens; built from the ``ranks`` of the pieces, the lowest of which merges first.

    Characters that no piece holds count one token for each byte.
    """

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.joined = {piece[i:i + 2] for piece in ranks for i in range(len(piece) - 1)}
        self.cost = {char: len(char.encode()) for piece in ranks for char in piece} | dict.fromkeys(ranks, 1)
        self.next: dict[tuple[int, str], int] = {}
        self.piece: list[str | None] = [None]
        self.inner = set()
        for piece in self.cost:
            at = 0
            for char in piece:
                if (at, char) not in self.next:
                    self.next[at, char] = len(self.piece)
                    self.piece.append(None)
                    self.inner.add(at)
                at = self.next[at, char]
            self.piece[at] = piece
        self.states: dict[tuple, State] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words = Words(self)
        # a text falls into words where no piece goes on from another character to a space
        apart = all(a == SPACE or b != SPACE for a, b in self.joined)
        self.cut = re.compile(f"{SPACE}+[^{SPACE}]*").findall if apart else lambda text: [text]

    def stable(self, left: str | None, right: str) -> bool:
        """Whether the two tokens stay apart when merged by themselves."""
        if left is None or left[-1] + right[0] not in self.joined:
            return True
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: str, right: str) -> bool:
        parts, border, never = [*left, *right], len(left), float("inf")
        ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            if at + 1 == border:
                return False
            border -= at + 1 < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    ranks[i] = self.ranks.get(parts[i] + parts[i + 1], never)
        return True

    def state(self, live: tuple = (), last: str | None = None) -> State:
        found = self.states.get((live, last))
        if found is None:
            found = self.states[live, last] = State(self, live, last)
        return found

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The transition of ``state`` on ``char``."""
        starts, last = state.live, state.last
        if (0, char) not in self.next:
            return (self.state((), ""), 0) if last == "" else (self.state(), len(char.encode()))
        if last != "":
            free = last is None or last[-1] + char not in self.joined
            starts = (*starts, (0, None if free else last, 0))
        live, token, added = [], "", 0
        for at, before, since in starts:
            at = self.next.get((at, char))
            if at is None:
                continue
            if at in self.inner:
                live.append((at, before, since))
            piece = self.piece[at]
            if token == "" and piece is not None and self.stable(before, piece):
                token, added = piece, since + self.cost[piece]
        return self.state(tuple((at, before, since - added) for at, before, since in live), token), added

    def _trim(self) -> None:
        if len(self.states) > STATES:
            for state in self.states.values():
                state.clear()
            self.states.clear()

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for null."""
        if not text:
            return 0
        return sum(map(self.words.__getitem__, self.cut(SPACE + text.replace(" ", SPACE))))

    def read(self, word: str) -> int:
        """Tokens of a stretch of text that no piece leaves."""
        self._trim()
        state, total = self.state(), 0
        for char in word:
            state, added = state[char]
            total += added
        return total

    def _entries(self, text: str, begin: int) -> list[Span]:
        """Tokens that may hold the character before ``begin``."""
        return [(a, b) for b in range(begin, min(begin + self.longest, len(text) + 1))
                for a in range(max(0, b - self.longest), begin) if b - a == 1 or text[a:b] in self.cost]

    def chunk_map(self, text: str, begin: int, end: int) -> dict[Span, dict[Span, int]]:
        """For each token that may end the text before ``begin``: the tokens that may then end the
        text before ``end``, and how many tokens further they are.

        ``text`` reaches ``longest`` characters beyond both places, or ends there.
        """
        self._trim()
        out: dict[Span, dict[Span, int]] = {}
        met: dict[tuple[int, int], tuple[dict[Span, int], int]] = {}
        for entry in self._entries(text, begin) if begin else [(0, 0)]:
            start, at = entry
            token = text[start:at]
            state, total = self.state((), token if token in self.cost else None), 0
            exits = out[entry] = {entry: 0} if at >= end else {}
            for at in range(at, min(len(text), end + self.longest - 1)):
                state, added = state[text[at]]
                total += added
                if at < begin + _SHARED and at + 1 < end:
                    if (at, id(state)) in met:
                        same, then = met[at, id(state)]
                        exits.update({span: n - then + total for span, n in same.items()})
                        break
                    met[at, id(state)] = exits, total
                if at + 1 >= end and state.last != "":
                    begun = at + 1 - len(state.last or " ")
                    if begun < end:
                        exits[begun, at + 1] = total
        return out


def compose(first: dict[Span, dict[Span, int]], second: dict[Span, dict[Span, int]]) -> dict[Span, dict[Span, int]]:
    """The map of two neighbouring chunks, read as one."""
    return {entry: {out: n + more for span, n in exits.items() for out, more in second.get(span, {}).items()}
            for entry, exits in first.items()}


def scan(maps: list[dict[Span, dict[Span, int]]]) -> dict[Span, dict[Span, int]]:
    """The map of all chunks, composed in pairs of neighbours, then in pairs of those."""
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0]


def piece_ranks(path: str) -> dict[str, float]:
    """The pieces of a ``sentencepiece`` byte-pair model file that texts can merge into."""
    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
            if not any(kind(i) for kind in special)}


def _count_column(text: str, shared) -> Column:
    @F.arrow_udf("long")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        for batch in texts:
            yield pa.array([counter.count(text.as_py()) for text in batch], pa.int64())

    return counts(F.col(text))


def _chunk_column(shared, chunk: int) -> Column:
    """The map of each chunk as rows of numbers: entry, exit and tokens between them."""

    @F.arrow_udf("array<struct<a: long, b: long, c: long, d: long, n: long>>")
    def maps(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value)
        kind = pa.list_(pa.struct({name: pa.int64() for name in "abcdn"}))
        for columns in parts:
            rows = []
            for part, at, begin in zip(*(column.to_pylist() for column in columns)):
                found = counter.chunk_map(part, begin - at, min(begin - at + chunk, len(part)))
                rows.append([dict(zip("abcdn", (*(x + at for x in (*entry, *out)), n)))
                             for entry, exits in found.items() for out, n in exits.items()])
            yield pa.array(rows, kind)

    return maps("part", "from", "begin")


def _composed(chunks: pd.DataFrame) -> pd.DataFrame:
    """Tokens of one text from the maps of its chunks."""
    maps = []
    for links in chunks.sort_values("begin")["map"]:
        maps.append({})
        for a, b, c, d, n in (link.values() for link in links):
            maps[-1].setdefault((a, b), {})[c, d] = n
    (total,) = scan(maps)[0, 0].values()
    return pd.DataFrame({"row": chunks["row"].iloc[:1], "tokens": [total]})


def _count_in_chunks(df: DataFrame, text: str, column: str, shared, around: int, chunk: int) -> DataFrame:
    """``df`` with token counts; the chunks of one text are read by different tasks."""
    # the checkpoint fixes the number of each row
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("all")).checkpoint()
    begins = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk))
    parts = (rows.select("row", F.concat(F.lit(SPACE), F.translate(F.col("all")[text], " ", SPACE)).alias("text"))
             .select("row", "text", F.explode(begins).alias("begin"))
             .withColumn("from", F.greatest(F.col("begin") - around, F.lit(0)))
             .select("row", "begin", "from", F.col("text").substr(
                 F.col("from") + 1, F.col("begin") - F.col("from") + chunk + around).alias("part")))
    maps = parts.repartition("row", "begin").select("row", "begin", _chunk_column(shared, chunk).alias("map"))
    totals = maps.groupBy("row").applyInPandas(_composed, "row long, tokens long")
    return rows.join(totals, "row").select("all.*", F.col("tokens").alias(column))


def with_token_counts(df: DataFrame, path: str | None = None, text: str = "text", column: str = "n_tokens",
                      chunk: int = CHUNK) -> DataFrame:
    """``df`` with the column ``column``: the tokens of each whole text, without begin or end tokens.

    ``path`` names a ``sentencepiece`` byte-pair model that takes texts as they are and puts a
    space before them; by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.
    Null and empty texts have no tokens.  Texts of more than ``chunk`` bytes are read in chunks.
    Repeated rows stay repeated, and a column of the same name is replaced.
    """
    df = df.drop(column)
    ship_package(df.sparkSession)
    ranks = piece_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    long = F.coalesce(F.octet_length(text), F.lit(0)) > chunk
    short = df.where(~long).withColumn(column, _count_column(text, shared))
    return short.unionByName(
        _count_in_chunks(df.where(long), text, column, shared, max(map(len, ranks)), chunk))
