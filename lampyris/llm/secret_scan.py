"""Find secrets in texts: fixed patterns, plus tokens that look random to a Markov model.

Two character-pair models are trained by counting, one on known secrets and one
on ordinary identifiers.  A token is a secret if the first explains it better
than the second by a margin per character.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and its least length.  A match whose secret is shorter is dropped.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Tokens the model judges: 16 or more characters of a key alphabet, a letter among them.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
#: Characters of a key; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
#: How much likelier, in nats a character pair, a secret must be than an identifier.
MARGIN = 0.5
#: Weight, in pairs, of a character's overall frequency beside its count after another one.
PRIOR_PAIRS = 5
#: Documents that labelled samples are taken from, at most (drawn by a hash of the id).
SAMPLE_DOCUMENTS = 20_000


@dataclass
class Model:
    """Log-likelihood ratio of each character pair, row by row of the alphabet."""

    ratios: list[float]

    def score(self, token: Column) -> Column:
        """Mean log-likelihood ratio of the token's character pairs; above 0 it looks random."""
        table, width = F.array(*map(F.lit, self.ratios)), len(ALPHABET) + 1
        code = lambda at: F.instr(F.lit(ALPHABET), F.substring(token, at, 1))
        total = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                            lambda total, i: total + F.element_at(table, code(i) * width + code(i + 1) + 1))
        return F.when(F.length(token) > 1, total / (F.length(token) - 1)).otherwise(F.lit(0.0))


def train(samples: DataFrame) -> Model:
    """Fit on ``samples (token, secret)``: 1 for known secrets, 0 for ordinary identifiers.

    A character's rare followers are estimated from how often each character
    follows any; without samples of a kind all pairs are equally likely in it.
    """
    width = len(ALPHABET) + 1
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at")
    pairs = samples.where("length(token) > 1").select("token", "secret", at)
    code = [F.instr(F.lit(ALPHABET), F.substring("token", F.col("at") + k, 1)) for k in (0, 1)]
    counts = pairs.groupBy((code[0] * width + code[1]).alias("pair")).agg(
        F.count_if(F.col("secret") == 1).alias("secrets"), F.count_if(F.col("secret") == 0).alias("others"))
    seen = {r["pair"]: (r["secrets"], r["others"]) for r in counts.collect()}
    logs = []
    for kind in (0, 1):
        rows = [[seen.get(a * width + b, (0, 0))[kind] for b in range(width)] for a in range(width)]
        follows = [sum(column) + 0.5 for column in zip(*rows, strict=True)]
        prior = [PRIOR_PAIRS * f / sum(follows) for f in follows]
        logs.append([log((n + p) / (sum(row) + PRIOR_PAIRS)) for row in rows for n, p in zip(row, prior, strict=True)])
    return Model([secret - other for secret, other in zip(*logs, strict=True)])


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(token, secret)`` from the texts of ``docs``: what the patterns find, and words and names of 8 or more characters."""
    n = max(1, docs.count())
    share = min(1.0, SAMPLE_DOCUMENTS / n)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(10**9)) < round(share * 10**9)).select("text")
    known = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS])
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]+[0-9]{0,4}(?:[_-](?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))*(?![A-Za-z0-9+/_=-])"), F.lit(0))
    return (drawn.select(F.explode(known).alias("token"), F.lit(1).alias("secret"))
            .unionAll(drawn.select(F.explode(words).alias("token"), F.lit(0).alias("secret"))).where("length(token) >= 8"))


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Array of ``(start, rank, end, kind)`` of the pattern's matches, in code points.

    Splitting gives the gaps between matches, so positions are running sums of lengths.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    parts = F.arrays_zip(gaps.alias("gap"), matches.alias("found"), secrets.alias("secret"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state, part):
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(part["secret"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["spans"])).otherwise(none)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, spans of each kind in ``PATTERNS``, those of kind ``random`` and ``text`` for every row of ``docs``.

    Each is an array of ``(start, rank, end, kind)``; null counts as an empty
    text.  ``random`` has the tokens the model takes for secrets that lie in no
    span of a pattern.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", *[_spans(F.col("text"), kind, i, p, g, n).alias(kind) for i, (kind, p, g, n) in enumerate(PATTERNS)],
        _spans(F.col("text"), "random", len(PATTERNS), TOKEN, 0, 16).alias("tokens"))
    known = F.concat(*[F.col(kind) for kind, *_ in PATTERNS])
    inside = lambda t: F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    random = F.filter("tokens", lambda t: ~inside(t) & (model.score(F.substring(F.col("text"), t["start"] + 1, t["end"] - t["start"])) > MARGIN))
    return found.select("doc_id", "text", *[kind for kind, *_ in PATTERNS], random.alias("random"))


def secret_report(docs: DataFrame, model: Model) -> DataFrame:
    """Counts of each pattern's finds and all spans as text, one row for every row of ``docs``."""
    found = find_secrets(docs, model)
    kinds = [kind for kind, *_ in PATTERNS]
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(_joined(F.concat(*kinds)), 256).alias("base_sha256"), _joined(F.concat(*kinds, "random")).alias("spans"))
