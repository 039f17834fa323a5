"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds words and word stems that labelled toxic texts use far more
often than clean ones. Its words lie in a trie; each word of a text becomes a
Levenshtein automaton that walks the trie, so one pass finds every lexicon
term within one edit (a letter added, dropped, changed or swapped with the
next). What stands around a hit decides its weight: inside quotation marks or
next to a reporting word it counts as a mention, next to an address such as
"you" as abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.language import labelled_sample
from innsight.llm.shared import stored

#: A word; signs between letters belong to it, as they often mask one.
WORD = re.compile(r"\w+(?:[*@$'-]\w+)*")
SHORTEST_STEM, LONGEST_STEM = 4, 10
#: Terms shorter than this are matched exactly only.
SHORTEST_FUZZY = 5
#: Words on either side of a hit that make up its context.
WINDOW = 6
REPORTING = frozenset("said says called calls word words term quote quoted wrote writes insult slur".split())
ADDRESS = frozenset("you your youre u ur".split())
OPENING, CLOSING = "\"'“‘«„", "\"'”’»“"
#: Weight of a hit that is only mentioned.
MENTIONED = 0.3
#: Assumed share of a term's uses that are misspelled.
MISSPELLED = 0.02
#: Words whose weight a task remembers.
REMEMBERED = 500_000
#: Marks the end of a whole word in the lexicon.
END = "$"


def near_terms(word: str, trie: dict) -> list[str]:
    """Terms of ``trie`` within one edit of ``word``.

    Bit i of a state says that i letters of the word are read. ``exact`` has no
    edit so far, ``edited`` one, and ``swapped`` is between two swapped letters.
    """
    masks: dict[str, int] = {}
    for i, letter in enumerate(word):
        masks[letter] = masks.get(letter, 0) | 1 << i
    full, found = 1 << len(word), []
    stack = [(trie, 1, 2, 0)]
    while stack:
        node, exact, edited, swapped = stack.pop()
        if END in node and (exact | edited) & full:
            found.append(node[END])
        for letter, below in node.items():
            if letter == END:
                continue
            mask = masks.get(letter, 0)
            same = (exact & mask) << 1
            after = (edited & mask) << 1 | exact << 1 | exact | same << 1 | (swapped & mask) << 2
            after &= 2 * full - 1
            pair = exact & mask >> 1
            if same or after or pair:
                stack.append((below, same, after, pair))
    return found


class Lexicon:
    """Terms with the chance that a text using them is toxic.

    ``terms`` maps a whole word (ending in ``$``) or a stem to that chance,
    ``fuzzy`` a whole word to the chance for a misspelling of it, and
    ``regular`` are words near a term that clean texts use.
    """

    def __init__(self, terms: dict[str, float], fuzzy: dict[str, float], regular: frozenset[str]):
        self.terms, self.fuzzy, self.regular = terms, fuzzy, regular
        self.stems = sorted({len(t) for t in terms if not t.endswith(END)})
        self.trie = build_trie(fuzzy)
        # One edit leaves the head or the tail of a term as it is.
        self.ends = {(n, *end) for t in fuzzy for n in range(len(t) - 1, len(t) + 2)
                     for end in ((0, t[:2]), (1, t[-2:]))}
        self.memory: dict[str, float] = {}

    def listed(self, word: str) -> float:
        """Weight of the term that this lower-case word is or begins with; 0 without one."""
        return max([self.terms.get(word + END, 0.0), *(self.terms.get(word[:n], 0.0) for n in self.stems if n <= len(word))])

    def weight(self, word: str) -> float:
        """Chance that a text with this lower-case word is toxic; 0 for other words."""
        best = self.listed(word)
        if not best and word not in self.regular:
            best = max((self.fuzzy[t] for t in self.near(word)), default=0.0)
        return best

    def near(self, word: str) -> list[str]:
        """Terms of which ``word`` may be a misspelling."""
        n = len(word)
        if (n, 0, word[:2]) in self.ends or (n, 1, word[-2:]) in self.ends:
            return near_terms(word, self.trie)
        return []

    def score(self, text: str | None) -> float:
        """Chance (0 to 1) that the text is toxic; 0 for null and for a text without hits."""
        text = (text or "").lower()
        words, memory = set(WORD.findall(text)), self.memory
        for w in words.difference(memory):
            memory[w] = self.weight(w)
        hits = {w: 0.0 for w in words if memory[w]}
        if hits:
            spans = list(WORD.finditer(text))
            for i, m in enumerate(spans):
                if m.group() in hits:
                    hits[m.group()] = max(hits[m.group()], memory[m.group()] * self.context(text, spans, i))
        if len(memory) > REMEMBERED:
            memory.clear()
        return 1 - math.prod(1 - x for x in hits.values())

    def context(self, text: str, spans: list[re.Match], i: int) -> float:
        """1 for abuse, less for a mention of the word at ``spans[i]``."""
        near = spans[max(0, i - WINDOW):i + WINDOW + 1]
        around = {m.group() for m in near}
        if around & ADDRESS:
            return 1.0
        before, after = text[near[0].start():spans[i].start()], text[spans[i].end():near[-1].end() + 1]
        # Quotation marks stand before a word or after one, apostrophes inside one.
        opened = len(re.findall(rf"(?<!\w)[{OPENING}]", before)) > len(re.findall(rf"[{CLOSING}](?!\w)", before))
        quoted = opened and re.search(rf"[{CLOSING}](?!\w)", after)
        return MENTIONED if quoted or around & REPORTING else 1.0


def build_trie(terms) -> dict:
    """Nested letters; ``$`` holds the term that ends there."""
    trie: dict = {}
    for term in terms:
        node = trie
        for letter in term:
            node = node.setdefault(letter, {})
        node[END] = term
    return trie


def _pieces(text: str) -> set[str]:
    """Stems and whole words of a text."""
    found = set()
    for w in set(WORD.findall(text.lower())):
        found.add(w + END)
        found.update(w[:n] for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1))
    return found


def _counted(rows: DataFrame, pieces_of) -> DataFrame:
    """In how many ``rows(text)`` each piece of ``pieces_of(text)`` occurs: ``(piece, texts)``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch.text:
                found.update(pieces_of(text))
        if found:
            yield pd.DataFrame({"piece": list(found), "texts": list(found.values())})

    return rows.select("text").mapInPandas(count, "piece string, texts long").groupBy("piece").agg(
        F.sum("texts").alias("texts"))


def _explaining(toxic: DataFrame, ranked: list[str], used: dict[str, int]) -> list[str]:
    """Those of the ``ranked`` terms that explain toxic texts.

    Near copies of one toxic text share many harmless words. Each term, the
    strongest first, has to be common among toxic texts or occur in some that no
    term before it explains. ``toxic`` is part of a bounded sample.
    """
    wanted = frozenset(ranked)

    @F.pandas_udf("array<string>")
    def terms_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(_pieces(t) & wanted))

    open_texts = [set(r.terms) for r in toxic.select(terms_in("text").alias("terms")).collect()]
    most, kept = max((used[t] for t in ranked), default=0), []
    for term in ranked:
        if used[term] >= most / 10 or sum(term in t for t in open_texts) >= 3:
            kept.append(term)
            open_texts = [t for t in open_texts if term not in t]
    return kept


def learn(rows: DataFrame, id_col: str, text_col: str, label_col: str, *, sample: int = 10_000) -> Lexicon:
    """Lexicon from at most ``sample`` labelled rows, which bound its size.

    A term is kept if at least 90% of the texts with it are toxic, if that could
    hardly come about by chance among all terms counted, and if it explains
    texts that stronger terms do not. Rows without text or label are left out; labels
    without both kinds give an empty lexicon.
    """
    known = labelled_sample(rows.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()), id_col, sample)
    known = stored(known.select(F.col(text_col).alias("text"), (F.col(label_col) > 0).alias("toxic")).distinct())
    toxic, clean = known.where("toxic"), known.where("not toxic")
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return Lexicon({}, {}, frozenset())
    base = n_toxic / (n_toxic + n_clean)
    used = {r.piece: r.texts for r in _counted(toxic, _pieces).where(F.col("texts") >= 3).collect()}
    candidates = frozenset(used)
    harmless = {r.piece: r.texts for r in _counted(clean, lambda t: _pieces(t) & candidates).collect()}

    def surprise(piece: str) -> float:
        a, b = used[piece], harmless.get(piece, 0)
        share = a / (a + b)
        return a * math.log(share / base) + (b and b * math.log((1 - share) / (1 - base)))

    chance = math.log(len(used) + 1) + 3
    strong = {p for p, a in used.items() if a >= 0.9 * (a + harmless.get(p, 0)) and surprise(p) > chance}
    # Of stems that occur in the same texts the longest says most, and makes shorter and longer ones needless.
    strong -= {p[:n] for p in strong for n in range(1, len(p)) if p[:n] in strong and used[p] >= 0.9 * used[p[:n]]}
    kept = {p for p in strong if not any(p[:n] in strong for n in range(1, len(p)))}
    kept = _explaining(toxic, sorted(kept, key=lambda p: (-surprise(p), p)), used)
    # A stem stands for whole words, which are misspelled as well.
    stems = frozenset(p for p in kept if not p.endswith(END))
    whole = [p[:-1] for p in sorted({*kept, *(p for p, a in used.items() if a >= 0.9 * (a + harmless.get(p, 0))
                                              and any(p[:n] in stems for n in range(SHORTEST_STEM, len(p))))})
             if p.endswith(END) and len(p) > SHORTEST_FUZZY]
    lexicon = Lexicon({p: (used[p] + 0.5) / (used[p] + harmless.get(p, 0) + 1) for p in kept},
                      dict.fromkeys(whole, 1.0), frozenset())
    regular = _counted(clean, lambda t: {w for w in WORD.findall(t.lower()) if lexicon.near(w) and not lexicon.listed(w)}).collect() if whole else []
    once = Counter(t for r in regular if r.texts == 1 for t in lexicon.near(r.piece))
    for term in whole:
        # Regular words seen once tell how many more there are that were never seen.
        expected = MISSPELLED * used[term + END]
        lexicon.fuzzy[term] = 0.9 * expected / (expected + once[term])
    return Lexicon(lexicon.terms, lexicon.fuzzy, frozenset(r.piece for r in regular))


def score_toxicity(docs: DataFrame, text_col: str, lexicon: Lexicon, to: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``to`` from 0 to 1; null and empty texts score 0.

    All rows and other columns stay; a column already called ``to`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([sent.value.score(t) for t in batch], dtype=float)

    return docs.withColumn(to, score(text_col))
