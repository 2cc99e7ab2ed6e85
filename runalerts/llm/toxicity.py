"""Toxicity by weak supervision: many lexicon and pattern voters, a label model, a linear classifier.

1. Terms are whole lower-case words and word beginnings. Those that occur in toxic texts far
   more often than chance allows form the lexicons, one per kind of term.
2. Each lexicon votes on a text, and so do a general insult list and a few text patterns.
   A generative label model (one hidden class, a firing rate per voter and class) is fitted
   by expectation maximisation on the votes of all texts outside the held-out fold. Voters
   that still agree within a class say the same thing twice, so their evidence is discounted.
3. A logistic classifier on the lexicon terms and voters learns the model's posterior labels
   of the labelled rows, where the given label is one more voter, of known accuracy.

Step 1 counts terms in all labelled rows, so rare terms are learned as labels grow in number.
Only step 3 takes a bounded sample of them (``MAX_LABELLED``). Held-out documents are never
learned from. Language, source and ids are no inputs of a score.

Defined results: a NULL or empty text has no terms and gets the classifier's base score.
Without labelled toxic texts the general list and the patterns are all there is. Labels that
contradict each other count as toxic. Repeated rows are scored alike, each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runalerts.llm.text_arrays import Texts, mix, slices
from runalerts.session import frozen_broadcast

MAX_LABELLED = 50_000
BROADCAST_LABELS = 1_000_000
MIN_PRECISION = 0.5
PREFIX_BYTES = (3, 4, 5, 6, 8)
FOLDS = 5
PERSON = 8.0  # log odds of a label that a person gave

# Widely known insults in English, German, French and Spanish.
INSULTS = (
    "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb imbecile jerk filth bastard "
    "dummkopf trottel abschaum versager arschloch widerlich "
    "connard imbécile salaud ordure crétin débile "
    "imbécil estúpido basura asqueroso cabrón payaso"
).split()

_WORD = np.zeros(256, bool)
_WORD[list(b"abcdefghijklmnopqrstuvwxyz0123456789")] = True
_WORD[128:] = True
_MARKS = {"exclaims": b"!", "masks": b"*", "mentions": b"@"}
VOTERS = ["word", *(f"prefix_{n}" for n in PREFIX_BYTES), "several_terms", "insults", *_MARKS]


def is_held_out(key: Column) -> Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == 0, F.lit(False))


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, kind (0 for a word, else the place of its length in PREFIX_BYTES plus 1) and text of each distinct term."""
    starts, ends, owner = texts.stretches(_WORD[texts.data])
    words = texts.hashes(starts, ends)
    _, first = np.unique(mix(words + owner.astype(np.uint64)), return_index=True)
    starts, ends, owner, words = starts[first], ends[first], owner[first], words[first]
    found = [(words, np.zeros(len(words), np.int64), owner)]
    for kind, n in enumerate(PREFIX_BYTES, 1):
        longer = ends - starts > n
        prefix = mix(texts.hashes(starts[longer], starts[longer] + n) + np.uint64(n))
        _, first = np.unique(mix(prefix + owner[longer].astype(np.uint64)), return_index=True)
        found.append((prefix[first], np.full(len(first), kind), owner[longer][first]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _lower(column: pa.Array) -> Iterator[Texts]:
    return slices(pc.utf8_lower(column))


_INSULT_HASHES = np.sort(np.concatenate([t.hashes(t.bounds[:-1], t.bounds[1:]) for t in slices(pa.array(INSULTS))]))


def _place(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` stand in the sorted ``table``, and which of them do."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


@dataclass
class Lexicon:
    """Sorted term hashes and the kind of each."""

    terms: np.ndarray
    kinds: np.ndarray

    def features(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and lexicon place of each term found, and the votes as a (texts, voters) table."""
        terms, kinds, owner = _terms(texts)
        at, found = _place(terms, self.terms)
        votes = np.zeros((len(texts), len(VOTERS)), bool)
        votes[owner[found], kinds[found]] = True
        several = len(PREFIX_BYTES) + 1
        votes[:, several] = np.bincount(owner[found & (kinds == 0)], minlength=len(texts)) > 1
        votes[owner[_place(terms, _INSULT_HASHES)[1]], several + 1] = True
        for place, mark in enumerate(_MARKS.values(), several + 2):
            votes[:, place] = texts.per_text(texts.data == mark[0]) > 2
        return owner[found], at[found], votes


def mine_lexicon(labelled: DataFrame) -> Lexicon:
    """The terms that mark toxic texts: count per term and class, keep what chance does not explain.

    ``labelled`` has text and toxic. A term in n texts, a share p of them toxic, is kept when
    n times the divergence of p from the overall share exceeds the log of the number of terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, done = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in _lower(batch.column(0)):
                terms, kinds, owner = _terms(texts)
                keys, first, inverse = np.unique(terms, return_index=True, return_inverse=True)
                hits = np.bincount(inverse, toxic[done + owner], minlength=len(keys)).astype(np.int64)
                columns = [keys.view(np.int64), kinds[first], hits, np.bincount(inverse, minlength=len(keys))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "kind", "toxic", "n"])
                done += len(texts)

    share = labelled.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    if not 0 < share < 1:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    terms = labelled.select("text", "toxic").mapInArrow(count, "term long, kind long, toxic long, n long")
    terms = terms.groupBy("term", "kind").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    p, q = F.col("toxic") / F.col("n"), F.lit(share)
    rest = F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - q))).otherwise(0.0)
    scored = terms.select("*", F.when(p > q, F.col("n") * (p * F.log(p / q) + rest)).otherwise(0.0).alias("score"))
    bound = F.log(F.lit(float(max(terms.count(), 2))))
    kept = scored.where((F.col("score") > bound) & (p > MIN_PRECISION)).select("term", "kind").toArrow()
    terms, kinds = kept["term"].to_numpy().view(np.uint64), kept["kind"].to_numpy()
    order = np.lexsort((kinds, terms))
    return Lexicon(terms[order], kinds[order])


def vote_patterns(documents: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Each combination of votes (at most two to the number of voters) and how many texts cast it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << len(VOTERS), np.int64)
        for batch in batches:
            for texts in _lower(batch.column(0)):
                votes = lexicon.features(texts)[2]
                total += np.bincount(votes @ (1 << np.arange(len(VOTERS))), minlength=len(total))
        cast = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cast), pa.array(total[cast])], ["pattern", "n"])

    rows = documents.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).collect()
    patterns = np.array([row[0] for row in rows], np.int64)
    return (patterns[:, None] >> np.arange(len(VOTERS))) & 1, np.array([row[1] for row in rows], float)


@dataclass
class LabelModel:
    """Firing rates of the voters in clean and toxic texts, the toxic share, and each voter's own evidence."""

    rates: np.ndarray
    share: float
    weight: np.ndarray

    def posterior(self, votes: np.ndarray, marked: np.ndarray | int = 0) -> np.ndarray:
        """Probability that a text with these votes is toxic; ``marked`` is a person's vote (1 toxic, -1 clean, 0 none)."""
        clean, toxic = self.rates
        evidence = np.where(votes, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        logit = np.log(self.share / (1 - self.share)) + evidence @ self.weight
        return 1 / (1 + np.exp(-np.clip(logit, -6, 6) - PERSON * marked))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> LabelModel:
    """Expectation maximisation over the vote patterns, with discounts for voters that agree within a class."""
    n = votes.shape[1]
    lexical = votes[:, : len(PREFIX_BYTES) + 2].sum(axis=1) + 2 * votes[:, VOTERS.index("insults")]
    toxic = np.where(lexical > 1, 0.95, np.where(lexical == 1, 0.3, 0.01))
    model = LabelModel(np.full((2, n), 0.5), 0.1, np.ones(n))
    for _ in range(steps if len(counts) else 0):
        members = np.stack([counts * (1 - toxic), counts * toxic])
        sizes = members.sum(axis=1, keepdims=True)
        rates = (members @ votes + 0.5) / (sizes + 1)
        # Within-class correlation of each pair of voters, averaged over the classes.
        shared = np.zeros((n, n))
        for own, size, rate in zip(members, sizes, rates):
            off = votes - rate
            cover = (off * own[:, None]).T @ off / (size + 1)
            spread = np.sqrt(np.outer(rate * (1 - rate), rate * (1 - rate)))
            shared += np.abs(cover) / np.maximum(spread, 1e-9) / 2
        np.fill_diagonal(shared, 0)
        share = float(np.clip(sizes[1, 0] / sizes.sum(), 1e-4, 0.5))
        model = LabelModel(rates, share, 1 / (1 + np.clip(shared, 0, 1).sum(axis=1)))
        toxic = model.posterior(votes)
    return model


@dataclass
class Classifier:
    """Logistic weights of the lexicon terms and the voters."""

    lexicon: Lexicon
    terms: np.ndarray
    voters: np.ndarray
    bias: float

    def score(self, texts: Texts) -> np.ndarray:
        owner, at, votes = self.lexicon.features(texts)
        logit = self.bias + votes @ self.voters + np.bincount(owner, self.terms[at], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(labelled: DataFrame, lexicon: Lexicon, model: LabelModel, steps: int = 1000) -> Classifier:
    """Logistic regression on the posterior labels of the bounded sample ``labelled``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked, done = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in _lower(batch.column(0)):
                owner, at, votes = lexicon.features(texts)
                order = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32)
                terms = pa.ListArray.from_arrays(pa.array(ends), pa.array(at[order].astype(np.int32)))
                pattern = votes @ (1 << np.arange(len(VOTERS)))
                toxic = pa.array(marked[done : done + len(texts)])
                yield pa.RecordBatch.from_arrays([terms, pa.array(pattern), toxic], ["terms", "pattern", "toxic"])
                done += len(texts)

    rows = labelled.select("text", "toxic").mapInArrow(features, "terms array<int>, pattern long, toxic boolean")
    rows = rows.groupBy("terms", "pattern", "toxic").count().collect()
    votes = (np.array([r.pattern for r in rows], np.int64)[:, None] >> np.arange(len(VOTERS))) & 1
    count = np.array([r["count"] for r in rows], float)
    owner = np.repeat(np.arange(len(rows)), [len(r.terms) for r in rows])
    terms = np.array([t for r in rows for t in r.terms], np.int64)
    target = model.posterior(votes, np.array([1 if r.toxic else -1 for r in rows]))
    out = Classifier(lexicon, np.zeros(len(lexicon.terms)), np.zeros(len(VOTERS)), -2.0)
    # Adaptive steps: rare terms move as fast as common ones.
    seen = [np.full_like(out.terms, 1e-8), np.full_like(out.voters, 1e-8), 1e-8]
    for _ in range(steps if len(rows) else 0):
        logit = out.bias + votes @ out.voters + np.bincount(owner, out.terms[terms], minlength=len(rows))
        off = count * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target)
        slopes = [np.bincount(terms, off[owner], minlength=len(out.terms)) + 0.1 * out.terms, off @ votes + 0.1 * out.voters, off.sum()]
        seen = [s + g * g for s, g in zip(seen, slopes)]
        moves = [0.3 * g / np.sqrt(s) for s, g in zip(seen, slopes)]
        out.terms, out.voters, out.bias = out.terms - moves[0], out.voters - moves[1], float(out.bias - moves[2])
    return out


def fit(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Learn the classifier from the documents and labels outside the held-out fold."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = frozen_broadcast(known.where(~is_held_out(F.col("doc_id"))), BROADCAST_LABELS)
    texts = documents.select("doc_id", "text")
    lexicon = mine_lexicon(texts.join(known, "doc_id").select("text", "toxic"))
    model = fit_label_model(*vote_patterns(documents.where(~is_held_out(F.col("doc_id"))), lexicon))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    return train(texts.join(F.broadcast(sample), "doc_id").select("text", "toxic"), lexicon, model)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """Score of each text between 0 and 1; higher is more likely toxic."""

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(classifier.score(texts) for texts in _lower(column))]))

    return scored(text.cast("string"))


def keep_civil(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is under one half, with the columns they came with."""
    return documents.where(toxicity(F.col("text"), fit(documents, labels)) < 0.5)
