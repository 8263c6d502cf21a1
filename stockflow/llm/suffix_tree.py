"""Language-model scores from a probabilistic suffix tree over words.

The tree's root is a smoothed word distribution. A context of one or two words becomes a state
below its shorter suffix if some next word is markedly likelier after it (the divergence test).
A state keeps the probabilities of those words and leaves the rest of its mass to its parent:

    P(w | s) = (count(s, w) - DISCOUNT) / count(s)     for the words that passed the test
    P(w | s) = backoff(s) * P(w | parent(s))           for all others

A text's score sums log10 P(w | longest state that ends before w). Written as the root's value plus
one correction for each state and edge on the path, the sum needs no lookup in order: every word, pair
and triple of the text adds what the model holds under its key. Any word can be part of a context or
follow one. The most frequent words are numbered and their values sent to every task, which saves most
of the joins; all else is joined by key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import saved, saved_meanwhile, shuffles_removed, table

SMOOTHING = 0.1
DISCOUNT = 0.5
#: Marks the end of a text, like a word.
END = -(1 << 63)
#: Bits that the number of a frequent word takes at most.
NUMBER = 20
PACKED = 1 << 62
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Masks of the first bytes of eight.
BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Two primes: a key sets the bits of its remainders in the filter that keeps most keys without a value
#: from being shuffled.
FILTER_BITS = (33_554_393, 33_554_383)
#: Bits in each of the filter's integers.
CELL = 62
Frames = Iterator[pd.DataFrame]
Save = Callable[[DataFrame, str], DataFrame]


@dataclass
class SuffixTree:
    """What every task needs of the model. Frequent words are numbered by their place in ``words``."""

    words: np.ndarray
    seen: np.ndarray
    log_p: np.ndarray
    backoff: np.ndarray  # log10, of the states of one frequent word
    known: np.ndarray | None = None  # filter of the keys of pairs and triples


@dataclass
class LanguageModel:
    tree: SuffixTree
    values: DataFrame  # key, base, extra, known: log10 P of the other words, corrections of states and edges
    unknown: float
    tokens: int


def share(spark: SparkSession, tree: SuffixTree) -> Broadcast:
    """Send a tree to all tasks, with its classes, which executors need not have installed."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(tree))


def received(shared: Broadcast) -> SuffixTree:
    return cloudpickle.loads(shared.value)


def slices(batches: Frames, column: str = "text", letters: int = 2_000_000) -> Frames:
    """The batches in parts of about that many bytes in ``column``, which bounds a task's memory."""
    for batch in batches:
        part = batch[column].map(len, na_action="ignore").fillna(0).cumsum() // letters
        yield from (rows for _, rows in batch.groupby(part, sort=False))


def read_words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, an end after each text's, and how many each text has.

    A hash is negative, so that it never equals the number of a frequent word.
    """
    texts = [text or b"" for text in texts]
    raw = b" %b %b" % (b" ".join(texts).lower(), bytes(8))
    white = WHITE[np.frombuffer(raw, np.uint8)[:-8]]
    turns = np.flatnonzero(white[1:] != white[:-1]) + 1
    start, length = turns[::2], turns[1::2] - turns[::2]
    eights = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))  # the eight bytes from each place on
    hashes, left = length.astype(np.uint64) * MIX[0], np.arange(len(start))
    for done in range(0, int(length.max(initial=0)), 8):
        left = left[length[left] > done]
        part = eights[start[left] + done] & BYTES[np.minimum(length[left] - done, 8)]
        x = (hashes[left] ^ part) * MIX[1]
        hashes[left] = (x ^ x >> np.uint64(32)) * MIX[2]
    words_before = np.searchsorted(start, np.cumsum([len(text) + 1 for text in texts]) + 1)
    sizes = np.diff(words_before, prepend=0) + 1
    found = np.full(len(start) + len(texts), END)
    found[np.arange(len(start)) + np.repeat(np.arange(len(texts)), sizes - 1)] = (hashes >> np.uint64(1)).astype(np.int64) + END
    return found, sizes


def packed(*words: np.ndarray) -> list[np.ndarray]:
    """Numbers of frequent words in one column, which makes the rows small; others stay apart."""
    frequent = np.logical_and.reduce([w >= 0 for w in words])
    one = sum(w << NUMBER * i for i, w in enumerate(reversed(words)))
    return [np.where(frequent, one, words[0]), *(np.where(frequent, PACKED, w) for w in words[1:])]


def unpacked(*columns: pd.Series) -> list[np.ndarray]:
    columns = [c.to_numpy() for c in columns]
    last = len(columns) - 1
    return [np.where(columns[-1] == PACKED, columns[0] >> NUMBER * (last - i) & (1 << NUMBER) - 1, c) for i, c in enumerate(columns)]


def numbers_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`read_words` gave for texts that :func:`number_words` saved."""
    return np.frombuffer(b"".join(texts), np.int64), texts.map(len).to_numpy(np.int64) // 8


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a word after a context, which is a word or the key of two.

    The numbers of frequent words stand in it one after the other, behind a leading 1. Sorted, such keys
    differ in few bytes, so they take little room in a shuffle. All others are 61 mixed bits, above those.
    """
    x = context.astype(np.uint64) * MIX[0]
    x = (x ^ x >> np.uint64(32)) + word.astype(np.uint64)
    x *= MIX[1]
    x = (x ^ x >> np.uint64(29)) * MIX[2]
    mixed = ((x ^ x >> np.uint64(32)) >> np.uint64(3)).astype(np.int64) | 1 << 61
    frequent = (context >= 0) & (context < 2 << 2 * NUMBER) & (word >= 0)
    start = np.where(context < 1 << NUMBER, context | 1 << NUMBER, context)
    return np.where(frequent, start << NUMBER | word, mixed)


def maybe_known(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes the filter that :func:`filter_of` made."""
    passed = np.ones(len(keys), bool)
    for bits in FILTER_BITS:
        left = np.flatnonzero(passed)
        bit = keys[left] % bits
        passed[left] = known[bit // CELL] >> bit % CELL & 1
    return passed


def filter_of(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size that passes every ``key``, and few others while it is not full.

    Its integers are gathered as columns: as rows they would take a hundred times their size.
    """
    bit = F.explode(F.array(*(F.col("key") % bits for bits in FILTER_BITS))).alias("bit")
    one = F.pow(F.lit(2), F.col("bit") % CELL).cast("long")
    cells = keys.select(bit).groupBy(F.floor(F.col("bit") / CELL).cast("int").alias("cell")).agg(F.bit_or(one).alias("bits")).toArrow()
    known = np.zeros(max(FILTER_BITS) // CELL + 1, np.int64)
    known[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return known


def places(sizes: np.ndarray) -> np.ndarray:
    """Of each word, the number of words before it in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def counted(keys: np.ndarray) -> pd.DataFrame:
    values, n = np.unique(keys, return_counts=True)
    return pd.DataFrame({"key": values, "n": n.astype(np.int64)})


def count_words(batches: Frames) -> Frames:
    for batch in slices(batches):
        yield counted(read_words(batch["text"])[0])


def number_texts(shared) -> Callable[[Frames], Frames]:
    def number(batches: Frames) -> Frames:
        frequent = received(shared).words
        row = TaskContext.get().partitionId() << 36
        for batch in slices(batches):
            words, sizes = read_words(batch["text"])
            if len(frequent):
                number = np.searchsorted(frequent, words).clip(max=len(frequent) - 1)
                words = np.where(frequent[number] == words, number, words)
            ends = (8 * np.cumsum(sizes)).tolist()
            raw = words.tobytes()
            words = [raw[a:b] for a, b in zip([0, *ends], ends)]
            yield batch.drop(columns="text").assign(words=words, row=np.arange(row, row + len(words)))
            row += len(words)

    return number


def count_pairs(batches: Frames) -> Frames:
    for batch in slices(batches, "words"):
        words, sizes = numbers_of(batch["words"])
        at = np.flatnonzero(places(sizes) >= 1)
        _, first, n = np.unique(joined(words[at - 1], words[at]), return_index=True, return_counts=True)
        at = at[first]
        context, word = packed(words[at - 1], words[at])
        yield pd.DataFrame({"context": context, "word": word, "n": n})


def count_triples(shared) -> Callable[[Frames], Frames]:
    """Occurrences of three words whose two pairs may both be frequent."""
    def count(batches: Frames) -> Frames:
        known = received(shared).known
        for batch in slices(batches, "words"):
            words, sizes = numbers_of(batch["words"])
            pairs = joined(words[:-1], words[1:])  # of the word at the same place and the next
            often = maybe_known(known, pairs)
            at = np.flatnonzero(places(sizes) >= 2)
            at = at[often[at - 2] & often[at - 1]]
            _, first, n = np.unique(joined(pairs[at - 2], words[at]), return_index=True, return_counts=True)
            at = at[first]
            first, second, word = packed(words[at - 2], words[at - 1], words[at])
            yield pd.DataFrame({"first": first, "second": second, "word": word, "n": n})

    return count


def with_word_counts(shared) -> Callable[[Frames], Frames]:
    """Each pair's key, and how often its words occur, if they are frequent."""
    def attach(batches: Frames) -> Frames:
        seen = np.append(received(shared).seen, 0).astype(float)  # the last one is for all others
        for batch in batches:
            context, word = unpacked(batch["context"], batch["word"])
            yield batch.assign(context=context, word=word, key=joined(context, word), seen=seen[context.clip(-1)], of_word=seen[word.clip(-1)])

    return attach


def with_backoff(shared) -> Callable[[Frames], Frames]:
    def attach(batches: Frames) -> Frames:
        backoff = received(shared).backoff
        for batch in batches:
            yield batch.assign(backoff=backoff[batch["context"]])

    return attach


def with_keys(batches: Frames) -> Frames:
    """Keys of each triple, of the context that its first two words are, and of its last two words."""
    for batch in batches:
        first, second, word = unpacked(batch["first"], batch["second"], batch["word"])
        context = joined(first, second)
        yield pd.DataFrame({"key": joined(context, word), "context": context, "up": joined(second, word), "n": batch["n"]})


@dataclass
class Vocabulary:
    """Words of the training texts: the root of the tree, and how often each occurs."""

    tree: SuffixTree
    others: DataFrame  # key, n: the words that are not frequent
    scale: float  # of the smoothed distribution
    tokens: int

    def probability(self, n):
        return (n + SMOOTHING) / self.scale


def count_vocabulary(texts: DataFrame, shared_words: int = 250_000) -> Vocabulary:
    """Count the words in all rows of the binary column ``text``.

    At most ``shared_words`` words, the most frequent, are sent to every task; the others are joined.
    That changes the work, not the model.
    """
    if shared_words > 1 << NUMBER:
        raise ValueError(f"at most {1 << NUMBER} words can be shared")
    counts = texts.mapInPandas(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    with shuffles_removed(texts.sparkSession):
        counts = saved(counts, "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + SMOOTHING * (distinct + 1)

    # the smallest count, in eighths of a doubling, that at most shared_words words reach
    step = F.floor(F.log2("n") * 8)
    floor, reached = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        reached += row["count"]
        if reached > shared_words:
            floor = row["step"] + 1
            break
    frequent = counts.where(step >= floor).toArrow().sort_by("key")
    words, n = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    tree = SuffixTree(words, n, np.log10((n + SMOOTHING) / scale), np.zeros(len(words)))
    return Vocabulary(tree, counts.where(step < floor), float(scale), int(total))


def number_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the binary column ``text`` by ``words``: 64-bit numbers, an end after the last one.

    A further column, ``row``, tells all rows apart.

    The result is saved, so that texts are split into words once for all that follows.
    """
    shared = share(texts.sparkSession, vocabulary.tree)
    fields = [f"`{c}` {kind}" for c, kind in texts.dtypes if c != "text"]
    return saved(texts.mapInPandas(number_texts(shared), ", ".join([*fields, "words binary", "row long"])), "numbered-words", compression="zstd")


def kept_edges(edges: DataFrame, ratio: float, save: Save) -> tuple[DataFrame, DataFrame]:
    """Edges with their probability ``p`` and whether it passes the divergence test; log10 backoff of the states."""
    edges = edges.withColumn("p", (F.col("n") - DISCOUNT) / F.col("seen"))
    edges = save(edges.withColumn("kept", F.col("p") >= ratio * F.col("parent")), "edges")
    left = (1 - F.sum("p")) / (1 - F.sum("parent"))
    return edges, edges.where("kept").groupBy("context").agg(F.log10(F.greatest(left, F.lit(1e-9))).alias("backoff"))


def word_pairs(texts: DataFrame, vocabulary: Vocabulary, least_count: int, save: Save) -> DataFrame:
    """All pairs of words in a row that occur ``least_count`` times, with what the root says of them."""
    pairs = texts.mapInPandas(count_pairs, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))
    shared = share(texts.sparkSession, vocabulary.tree)
    fields = "context long, word long, n long, key long, seen double, of_word double"
    pairs = save(pairs.where(F.col("n") >= least_count).mapInPandas(with_word_counts(shared), fields), "pairs")
    rare = pairs.where("context < 0 or word < 0")
    for column, count in (("context", "seen"), ("word", "of_word")):
        # a frequent word looks for the pair's own key, which no word has, so that it does not gather in one task
        wanted = F.when(F.col(column) < 0, F.col(column)).otherwise(F.col("key"))
        others = vocabulary.others.select(F.col("key").alias("wanted"), F.col("n").alias("found"))
        rare = rare.withColumn("wanted", wanted).join(others, "wanted", "left").withColumn(count, F.coalesce("found", count)).drop("wanted", "found")
    pairs = pairs.where("context >= 0 and word >= 0").unionByName(rare)
    return pairs.select("key", "context", "n", "seen", vocabulary.probability(F.col("of_word")).alias("parent"))


def learn(texts: DataFrame, vocabulary: Vocabulary, least_count: int = 5, ratio: float = 2.0) -> LanguageModel:
    """Learn from all ``texts``, as :func:`number_words` gives them.

    A next word passes the divergence test if it follows the context ``least_count`` times and
    ``ratio`` times as often as after the shorter context. Both hold for any word and context, however
    large the corpus.
    """
    with saved_meanwhile(texts.sparkSession) as save:
        return learn_edges(texts, vocabulary, least_count, ratio, save)


def learn_edges(texts: DataFrame, vocabulary: Vocabulary, least_count: int, ratio: float, save: Save) -> LanguageModel:
    """The work of :func:`learn`. What it saves by ``save`` is of no use once the model is there."""
    words = vocabulary.tree
    edges, states = kept_edges(word_pairs(texts, vocabulary, least_count, save), ratio, save)
    states = save(states, "states")
    own = states.where("context >= 0").toArrow()  # one row for each frequent word at most
    tree = SuffixTree(words.words, words.seen, words.log_p, np.zeros(len(words.words)))
    tree.backoff[own["context"].to_numpy()] = own["backoff"].to_numpy()
    shared = share(texts.sparkSession, tree)
    frequent = edges.where("context >= 0")
    frequent = frequent.mapInPandas(with_backoff(shared), ", ".join(f"{c} {kind}" for c, kind in [*frequent.dtypes, ("backoff", "double")]))
    other_states = states.where("context < 0")
    edges = frequent.unionByName(edges.where("context < 0").join(other_states, "context", "left").fillna(0.0, ["backoff"]))
    after = F.when(F.col("kept"), F.col("p")).otherwise(F.col("parent") * F.pow(F.lit(10.0), "backoff"))
    correction = F.log10(F.col("p") / F.col("parent")) - F.col("backoff")
    edges = save(edges.select("key", "n", after.alias("after"), F.when(F.col("kept"), correction).alias("extra")), "edges")

    tree.known = filter_of(edges)
    shared = share(texts.sparkSession, tree)
    triples = texts.mapInPandas(count_triples(shared), "first long, second long, word long, n long")
    triples = triples.groupBy("first", "second", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    triples = triples.mapInPandas(with_keys, "key long, context long, up long, n long")
    # both pairs of a triple are at least as frequent, so they are among the edges
    triples = triples.join(edges.select(F.col("key").alias("context"), F.col("n").alias("seen")), "context")
    triples = triples.join(edges.select(F.col("key").alias("up"), F.col("after").alias("parent")), "up")
    longer, longer_states = kept_edges(triples, ratio, save)
    longer_states = save(longer_states, "states")
    longer = longer.where("kept").join(longer_states, "context")

    none = F.lit(0.0)
    parts = [
        vocabulary.others.select("key", F.log10(vocabulary.probability(F.col("n"))).alias("base"), none.alias("extra"), F.lit(1).alias("known")),
        *(rows.select("key", none.alias("base"), extra.alias("extra"), F.lit(0).alias("known")) for rows, extra in (
            (other_states.withColumnRenamed("context", "key"), F.col("backoff")), (edges.where("extra is not null"), F.col("extra")),
            (longer_states.withColumnRenamed("context", "key"), F.col("backoff")), (longer, correction),
        )),
    ]
    values = saved(reduce(DataFrame.unionByName, parts), "model")
    tree.known = filter_of(values.where("key >= 0"))
    return LanguageModel(tree, values, float(np.log10(SMOOTHING / vocabulary.scale)), vocabulary.tokens)


def score_frequent(shared) -> Callable[[Frames], Frames]:
    """What the shared part of the model gives for each text, and how many of its words are frequent."""
    def score(batches: Frames) -> Frames:
        tree = received(shared)
        for batch in slices(batches, "words"):
            words, sizes = numbers_of(batch["words"])
            text, frequent = np.repeat(np.arange(len(sizes)), sizes), words >= 0
            log_p, backoff = (np.bincount(text[frequent], x[words[frequent]], minlength=len(sizes)) for x in (tree.log_p, tree.backoff))
            known = np.bincount(text[frequent], minlength=len(sizes))
            yield batch.drop(columns="words").assign(n_tokens=sizes, frequent=known, here=log_p, more=backoff)

    return score


def find_keys(shared) -> Callable[[Frames], Frames]:
    """The keys to look up for each text: its other words, and the pairs and triples that may have a value."""
    def find(batches: Frames) -> Frames:
        tree = received(shared)
        for batch in slices(batches, "words", 4_000_000):
            words, sizes = numbers_of(batch["words"])
            text, place = np.repeat(np.arange(len(sizes)), sizes), places(sizes)
            pairs = joined(words[:-1], words[1:])
            second, third, rare = np.flatnonzero(place >= 1), np.flatnonzero(place >= 2), np.flatnonzero(words < 0)
            found = [(text[rare], words[rare])]
            for at, keys in ((second, pairs[second - 1]), (third, joined(pairs[third - 2], words[third]))):
                maybe = maybe_known(tree.known, keys)
                found.append((text[at[maybe]], keys[maybe]))
            text, keys = (np.concatenate(f) for f in zip(*found))
            order = np.argsort(keys, kind="stable")  # sorted keys take less room in the shuffle
            text, keys = text[order], keys[order]
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[:len(keys)])
            rows = batch["row"].to_numpy()[text[first]]
            yield pd.DataFrame({"row": rows, "key": keys[first], "times": np.diff(first, append=len(keys))})

    return find


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """log10 probability of every whole text: by single words (``base_score``) and by the tree (``score``).

    ``docs`` holds ``key``, ``words`` and ``row``, as :func:`number_words` gives them.

    Returns one row per input row: ``key``, ``n_tokens`` (words and the end), ``n_known`` (those seen
    in training) and the two scores. A null or empty text is an end alone. Repeated rows are scored
    each by itself.
    """
    shared = share(docs.sparkSession, model.tree)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select("row", F.col(key).alias("doc"), "words")
    texts = rows.mapInPandas(score_frequent(shared), f"row long, doc {kind}, n_tokens long, frequent long, here double, more double")
    # several values of one key add up
    found = docs.select("row", "words").mapInPandas(find_keys(shared), "row long, key long, times long")
    found = found.join(model.values.hint("shuffle_hash"), "key").groupBy("row").agg(
        *(F.sum(F.col("times") * F.col(c)).alias(c) for c in ("known", "base", "extra"))
    )
    known, base, extra = (F.coalesce(c, F.lit(0)) for c in ("known", "base", "extra"))
    sums = texts.join(found, "row", "left").select(
        F.col("doc").alias(key), "n_tokens", (F.col("frequent") + known).alias("n_known"), (F.col("here") + base).alias("seen"), (F.col("more") + extra).alias("extra")
    )
    base_score = F.col("seen") + (F.col("n_tokens") - F.col("n_known")) * F.lit(model.unknown)
    return sums.select(key, "n_tokens", "n_known", base_score.alias("base_score"), (base_score + F.col("extra")).alias("score"))


def held_out(key: str):
    """A tenth of the documents, by a checksum of their key, is kept from training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from nine tenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    vocabulary = count_vocabulary(docs.where(~held_out("doc_id")).select("text"))
    docs = number_words(docs, vocabulary)
    model = learn(docs.where(~held_out("doc_id")).select("words"), vocabulary)
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
