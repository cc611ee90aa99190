"""Spelling variants in a corpus: rare words one letter away from a much more frequent one.

Words that are near each other share grams (short runs of letters), so an index from
grams to words finds them. Grams have variable length: a dictionary holds the frequent
ones, and a gram grows by a letter while it is in the dictionary, up to a longest
length, so that its list stays short. One edit changes a bounded number of a word's
grams. The bound is computed for each word, and says how many of its lists, shortest
first, must be merged for no near word to be missed: one more than an edit can change.

Words in the same list are compared. A shared gram lies before or after the edit, so all
letters on its other side are equal as well. The lists of grams that stay frequent at the
longest length are divided by these letters, and very long lists once more, by the
remaining letters without each one in turn, which near words share too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sessionlytics.llm.common import stored

# Runs of Latin letters.
WORD = "[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# The dictionary comes from about this many words. It sets how lists are cut, never which
# words are near.
SAMPLE_WORDS = 200_000
# Letters of the longest words that grams index. Longer runs (encoded data, say) are in
# lists by their halves.
INDEXED_LETTERS = 40
# Words from which on a gram is frequent, and from which on its lists are divided.
FREQUENT, LONG_LIST = 64, 1000
# Times that a gram in the dictionary occurs in the sample at least.
SEEN = 8
# Letters of words that are compared many at a time; longer ones are compared singly.
COMPARED_LETTERS = 24
# Pairs compared at once, and rows of lists held at once.
PAIRS, ROWS = 1 << 18, 1 << 17
# Characters of text whose words a task counts before it passes them on.
COUNTED_CHARACTERS = 1 << 24


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for each run of Latin letters
    with A-Z in lower case. Shorter and rarer ones are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD.replace("+", f"{{{least_letters},}}")).findall
        counts, seen = Counter(), 0

        def flush():
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # Bytes have lower case for A-Z only.
                text = (text.as_py() or "").encode().lower().decode()
                counts.update(find(text))
                seen += len(text)
                if seen > COUNTED_CHARACTERS:
                    yield flush()
                    counts.clear()
                    seen = 0
        yield flush()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams that more than FREQUENT words hold, with their number of places in all words,
    estimated from a sample. As each is seen often in it, there are few.
    """
    every = max(1, -(-words.count() // SAMPLE_WORDS))
    sample = words.where(F.length("word") <= INDEXED_LETTERS).where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0)
    places = ", ".join(
        f"transform(sequence(1, length(word) - {n - 1}), p -> substring(word, p, {n}))" for n in range(SHORTEST_GRAM, longest + 1)
    )
    counted = sample.select(F.explode(F.expr(f"flatten(array({places}))")).alias("gram")).groupBy("gram").count()
    found = counted.where((F.col("count") >= SEEN) & (F.col("count") * every > FREQUENT)).toArrow()
    return {g: c * every for g, c in zip(found["gram"].to_pylist(), found["count"].to_pylist(), strict=True)}


def grams(word: str, frequent: dict[str, int], longest: int) -> tuple[list[str], int]:
    """The gram at each place of a word, and how many of them one edit can change at most."""
    n, found = len(word), []
    # Edits at place i, or an insertion before it, change the grams that begin at or
    # before i and depend on a letter from i on.
    begins, ends = [0] * (n + 2), [0] * (n + 2)
    for p in range(n - SHORTEST_GRAM + 1):
        end = p + SHORTEST_GRAM
        while end < n and end - p < longest and word[p:end] in frequent:
            end += 1
        found.append(word[p:end])
        # A gram that only the word's end has stopped depends on what is appended.
        open_end = end == n and end - p < longest and word[p:end] in frequent
        begins[p] += 1
        ends[end + open_end] += 1
    changed = most = 0
    for started, ended in zip(begins, ends, strict=True):
        changed += started - ended
        most = max(most, changed)
    return found, most


def _lists(word: str, frequent: dict[str, int], longest: int) -> set[int]:
    """The lists that hold a word."""
    lists, n = set(), len(word)
    if n > INDEXED_LETTERS:
        # Of two words, the shorter one's length says where both are halved.
        for base in (n - 1, n):
            half = base // 2
            lists |= {f"<{base} {word[:half]}", f">{base} {word[n - base + half :]}"}
    if n <= INDEXED_LETTERS + 1:
        lists |= _gram_lists(word, frequent, longest)
    return {xxh3_64_intdigest(key) - (1 << 63) for key in lists}


def _gram_lists(word: str, frequent: dict[str, int], longest: int) -> set[str]:
    """Names of the lists that a word's grams lead to."""
    found, most = grams(word, frequent, longest)
    merged = set(sorted(found, key=lambda g: (frequent.get(g, 0), g))[: most + 1])
    lists = set()
    for p, gram in enumerate(found):
        if gram not in merged:
            continue
        if gram not in frequent:
            lists.add(gram)
            continue
        end = p + len(gram)
        for side, equal, rest in (("<", word[:end], word[end:]), (">", word[p:], word[:p])):
            key = side + equal
            if frequent[gram] <= LONG_LIST:
                lists.add(key)
            else:
                lists.add(f"{key} {rest}")
                lists.update(f"{key} {rest[:i]}{rest[i + 1 :]}" for i in range(len(rest)))
    return lists


def _parities(word: str) -> int:
    """Bits of the letters that occur an odd number of times. One edit changes two at most."""
    bits = 0
    for c in word:
        bits ^= 1 << (ord(c) & 63)
    return bits - (1 << 63)


def _post(shared, longest: int):
    """Arrow function: a row for each list that a word is in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            words = batch["word"].to_pylist()
            lists = [_lists(w, frequent, longest) for w in words]
            at = np.repeat(np.arange(len(words)), [len(x) for x in lists])
            letters, parities = [len(w) for w in words], [_parities(w) for w in words]
            rows = pa.RecordBatch.from_arrays(
                [batch["id"], batch["n"], batch["word"], pa.array(letters, pa.int32()), pa.array(parities, pa.int64())],
                ["id", "n", "word", "letters", "parities"],
            ).take(pa.array(at))
            yield rows.append_column("list", pa.array([k for x in lists for k in x], pa.int64()))

    return run


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    p = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[p + (len(a) == len(b)) :] == b[p + 1 :]


def _near(letters: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words at ``a`` are one edit from those at ``b``, which are as long or
    one letter longer. Rows of ``letters`` are padded with zeros.
    """
    x, y = letters[a], letters[b]
    differ = x != y
    first = differ.argmax(1)
    moved = np.zeros_like(differ)
    moved[:, :-1] = x[:, :-1] != y[:, 1:]
    after = np.arange(letters.shape[1])[None, :] >= first[:, None]
    return np.where(sizes[a] == sizes[b], differ.sum(1) == 1, ~(moved & after).any(1))


def _compare(rows: pa.Table) -> pa.RecordBatch:
    """Near words among whole lists, sorted by list and length."""
    lists, sizes, parities, ids, counts = (rows[c].to_numpy() for c in ("list", "letters", "parities", "id", "n"))
    words = rows["word"].to_pylist()
    matrix = np.array([w[:COMPARED_LETTERS] for w in words], f"U{COMPARED_LETTERS}").view(np.uint32).reshape(len(words), COMPARED_LETTERS)
    # Each word meets those after it in its list that are as long or one letter longer.
    starts = np.flatnonzero(np.r_[True, (lists[1:] != lists[:-1]) | (sizes[1:] != sizes[:-1])])
    ends = np.r_[starts[1:], len(lists)]
    follows = np.r_[(lists[starts[1:]] == lists[starts[:-1]]) & (sizes[starts[1:]] == sizes[starts[:-1]] + 1), False]
    last = np.repeat(np.where(follows, np.r_[ends[1:], 0], ends), ends - starts)
    partners = last - np.arange(len(lists)) - 1
    total, found, start = np.cumsum(partners), [], 0
    while start < len(lists):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
        own = partners[start:end]
        a = np.repeat(np.arange(start, end), own)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(own) - own, own)
        alike = np.bitwise_count(parities[a] ^ parities[b]) <= 2
        a, b = a[alike], b[alike]
        short = sizes[b] <= COMPARED_LETTERS
        near = np.zeros(len(a), bool)
        near[short] = _near(matrix, sizes, a[short], b[short])
        near[~short] = [one_edit_apart(words[i], words[j]) for i, j in zip(a[~short], b[~short], strict=True)]
        found.append(np.stack((a[near], b[near])))
        start = end
    a, b = np.concatenate(found, 1)
    pairs = np.unique(np.stack((np.r_[ids[a], ids[b]], np.r_[ids[b], ids[a]], np.r_[counts[b], counts[a]])), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], ["id", "near", "near_n"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of lists that arrive in order, some whole ones at a time."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= ROWS:
            rows = pa.Table.from_batches(held)
            cut = int(np.searchsorted(rows["list"].to_numpy(), rows["list"][-1].as_py()))
            if cut:
                yield _compare(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
            n = len(rows) - cut
    if n:
        yield _compare(pa.Table.from_batches(held))


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """``id``, ``near`` and ``near_n``: each pair of words one edit apart, from both sides,
    once or more often. ``words`` has ``id``, ``word`` (distinct) and ``n``.
    """
    # One edit must leave a gram of the shortest words as it is.
    longest = min(LONGEST_GRAM, least_letters - SHORTEST_GRAM)
    if longest < SHORTEST_GRAM:
        raise ValueError("words need four letters at least")
    shared = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))
    posted = words.select("id", "n", "word").mapInArrow(
        _post(shared, longest), "id long, n long, word string, letters int, parities long, list long"
    )
    # A fixed number of tasks, as comparing rows takes longer than their bytes suggest.
    return posted.repartition(_tasks(words), "list").sortWithinPartitions("list", "letters").mapInArrow(_merge, "id long, near long, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: the last word that following ``form`` leads to. Each round
    doubles how far a row looks.
    """
    reached = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("id").alias("at"), F.col("root").alias("next"))
        joined = reached.join(further, F.col("root") == F.col("at"), "left")
        step = stored(joined.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        reached = step.select("id", "root")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(
    docs: DataFrame, times: int = 10, text_col: str = "text", least_letters: int = 7, least_count: int = 2
) -> DataFrame:
    """For each word of the texts (see ``word_counts``): ``word, form, root, n, n_near,
    form_n``.

    ``n_near`` is the number of words one inserted, deleted or replaced letter away.
    ``form`` is the most frequent of them (of equal ones the first in code-point order),
    if it occurs ``times`` as often as the word, else null. ``root`` is the last word that
    forms lead to from the word, or the word itself.

    Null and empty texts have no words. Repeated rows count each time. Other columns of
    ``docs`` are not read.
    """
    # Ids follow the order of the words.
    counted = word_counts(docs, text_col, least_letters, least_count)
    counted = counted.repartitionByRange(_tasks(docs), "word").sortWithinPartitions("word")
    words = stored(counted.withColumn("id", F.monotonically_increasing_id()), "words")
    pairs = near_words(words, least_letters).repartition("id").groupBy("id", "near").agg(F.first("near_n").alias("near_n"))
    best = F.max(F.struct("near_n", (-F.col("near")).alias("order")))
    near = pairs.groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    described = stored(
        words.join(near.withColumnRenamed("id", "of"), F.col("id") == F.col("of"), "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("best.near_n") >= times * F.col("n"), F.struct((-F.col("best.order")).alias("id"), F.col("best.near_n").alias("n"))).alias("form"),
        ),
        "near-words",
    )
    roots = _roots(described.where("form IS NOT NULL").select("id", F.col("form.id").alias("form")))
    names = words.select(F.col("id").alias("named"), F.col("word").alias("name"))
    led = described.where("form IS NOT NULL").select("id", "form.id").toDF("of", "form_id").join(roots.toDF("at", "root_id"), F.col("of") == F.col("at"))
    led = led.join(names.toDF("f", "form_word"), F.col("form_id") == F.col("f")).join(names.toDF("r", "root_word"), F.col("root_id") == F.col("r"))
    return described.join(led.select("of", "form_word", "root_word"), F.col("id") == F.col("of"), "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )
