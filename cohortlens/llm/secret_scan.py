"""Credentials left in texts: keys, tokens and passwords.

Any long run of letters and digits may be a credential, with dots or without, and so may any password
in a url, any value assigned to a word such as "password", and any private key block. Most are not: card numbers, checksums,
identifiers, file names, plain words. A random forest separates them by the candidate's length and mix of
characters, how often the kind of character changes, how much of it is dictionary words, and the
words and the path it stands in.

The forest learns from labelled findings. Where none are given, :func:`settled` labels those whose
form leaves no doubt, such as a provider's key format on one side and plain numbers on the other. At
most ``SAMPLE_FINDINGS`` findings of each label are used. Its trees then become one SQL expression,
which scores the candidates of a text in place: texts are neither exploded nor shuffled. They are read
twice, once to learn and once to score.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.quality_rules import let
from cohortlens.llm.tables import stored

SAMPLE_FINDINGS = 5_000
TREES = 20
DEPTH = 5
LEAST_SCORE = 0.5
CONTEXT_CHARS = 40
# A random string has more different characters the longer it is, up to about this length.
VARIED_CHARS = 64
MASK = "[secret removed]"

CREDENTIAL_WORDS = r"(?i)passw|passphrase|secret|token|api.?key|access.?key|credential|private.?key|auth(?!or(?!iz))"
# The value after a credential word and ":" or "=": all of a quoted one, else up to a space or closing mark.
NAMED = (
    r"(?<=[:=\s\x22'])(?<=[:=]\s{0,3}[\x22']?)(?=[^\s\x22'=:])(?!(?i:bearer|basic)\s)"
    r"(?<=(?i:passw|passwd|password|passphrase|secret|token|api.?key|access.?key|credentials?|private.?key|auth|authorization)"
    r"(?:[_-][A-Za-z0-9_-]{0,20})?[\x22']?\s{0,3}[:=]\s{0,3}[\x22']?)"
    r"(?:(?<=\x22)[^\x22\n]++(?=\x22)|(?<=')[^'\n]++(?=')|[^\s\x22'<>]*[^\s\x22'<>,;.)}\]])"
)
# The password of scheme://user:password@host.
IN_URL = r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]+(?=@)"
# At least 16 characters with a digit, not inside a longer run, e-mail address or url: parts joined by dots, or one run.
DOTTED = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z_.-]*+[0-9])(?=[A-Za-z0-9_-]++\.[A-Za-z0-9_-])(?>[A-Za-z0-9_.-]{15,}[A-Za-z0-9_-])(?![@/])"
RUN = r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+={0,2}(?![@.][A-Za-z0-9])"
# A private key with its first and last line, and header lines if there are any.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:\s{0,4}[A-Za-z-]{1,40}: [^\n]*+){0,8}"
    r"[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
)
CANDIDATE = "|".join((KEY_BLOCK, NAMED, IN_URL, DOTTED, RUN))
# What stands for a value or is none: words, names of hosts and files, calls, three words in a row.
PLAIN = (
    r"^[A-Za-z]?[a-z]*[!?]*$|^[a-z]+([ -][a-z]+)*$|^[0-9.,]{1,5}$|\.[a-z]{2,5}$|^[A-Za-z_.]+[(\[]"
    r"|(^|\s)(\p{L}+[,.;:!?]*\s+){2}\p{L}+([,.;:!?\s]|$)"
    # Variables and blanks to fill in: $NAME, $name, ${name}, <name>, {name}, %s, %(name)s, %NAME%, [name], ***.
    r"|^\$([A-Z_][A-Z0-9_]*|[a-z_]+|[({].*)$|^<[^>]*>?$|^\{|^%([a-z]|[({].*|[A-Z_]+%)$|^\[[A-Za-z _-]*\]?$|^\*+$"
)

# Formats that providers document for their keys.
PROVIDER_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{24,}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*)$"
ASSIGNED = r"[:=]\s*[\x22']?$"
URL_USER = r"://[^\s/:@]*:$"
HARMLESS_WORDS = r"(?i)example|sample|dummy|placeholder|checksum|commit|sha-?1|sha-?256|md5|isbn|invoice|order|uuid|card"
HARMLESS_PATHS = r"(?i)test|example|fixture|sample|docs?/"
DICTIONARY = r"(?i)the|and|for|with|from|this|that|have|not|you|are|was|user|name|file|data|test|page|image|index|value|example|version|report|project|version|number|order|item|your|key|here"


def places(secret: Column) -> Column:
    """A pattern for the places of a secret; short ones do not count within longer words."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])"))
    return F.when(F.length(secret) < 16, whole).otherwise(quoted)


def candidates(text: Column, path: Column) -> Column:
    """Candidates of one text with their features, once for each kind of surroundings they occur in."""
    text = F.coalesce(text, F.lit(""))
    flag = lambda c, pattern: F.when(c.rlike(pattern), 1.0).otherwise(0.0)

    def features(secret: Column) -> Column:
        length = F.length(secret)
        share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / length
        form = F.struct(
            secret.alias("secret"),
            length.cast("double").alias("length"),
            share(r"[0-9]").alias("digits"),
            share(r"[A-Z]").alias("capitals"),
            share(r"[0-9](?![0-9])|[A-Z](?![A-Z])|[a-z](?![a-z])").alias("changes"),
            (F.size(F.array_distinct(F.split(secret, ""))) / F.least(length, F.lit(VARIED_CHARS))).alias("variety"),
            (1 - F.length(F.regexp_replace(secret, DICTIONARY, "")) / length).alias("words"),
            flag(secret, PLAIN).alias("plain"),
            flag(F.coalesce(path, F.lit("")), HARMLESS_PATHS).alias("harmless_path"),
        )
        # The text around a place is the end of the part before it and the start of the part after it.
        parts = F.transform(
            F.split(text, places(secret), -1),
            lambda part: F.struct(F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS).alias("end"), F.substring(part, 1, CONTEXT_CHARS).alias("start")),
        )

        def surroundings(parts: Column) -> Column:
            before, after = F.slice(parts, 1, F.size(parts) - 1), F.slice(parts, 2, F.size(parts) - 1)
            return F.array_distinct(F.zip_with(before, after, lambda a, b: around(a["end"], b["start"])))

        def around(before: Column, after: Column) -> Column:
            return F.struct(
                flag(before, CREDENTIAL_WORDS).alias("credential_near"),
                flag(before, ASSIGNED).alias("assigned"),
                F.when(before.rlike(URL_USER) & after.startswith("@"), 1.0).otherwise(0.0).alias("in_url"),
                flag(F.concat_ws(" ", before, after), HARMLESS_WORDS).alias("harmless_near"),
            )

        return let(form, lambda f: F.transform(let(parts, surroundings), lambda p: F.struct(
            f["secret"].alias("secret"), *[(p if n in PLACE_FEATURES else f)[n].alias(n) for n in FEATURES]
        )))

    return F.flatten(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))), features))


PLACE_FEATURES = ("credential_near", "assigned", "in_url", "harmless_near")
FEATURES = (
    "length", "digits", "capitals", "changes", "variety", "words", "credential_near", "assigned",
    "in_url", "harmless_near", "plain", "harmless_path",
)


def settled(finding: Column) -> Column:
    """1 or 0 for candidates whose form leaves no doubt, else null."""
    secret, near, assigned = finding["secret"], finding["credential_near"] == 1, finding["assigned"] == 1
    harmless = (finding["harmless_near"] == 1) | (finding["harmless_path"] == 1)
    return (
        F.when(secret.startswith("-----BEGIN "), 1)
        .when(secret.rlike(PROVIDER_FORMATS) & ~harmless, 1)
        .when((finding["plain"] == 1) & (finding["in_url"] == 0), 0)
        .when((finding["in_url"] == 1) & (finding["words"] < 0.3) & ~harmless, 1)
        .when(near & assigned & (finding["variety"] > 0.2) & (finding["words"] < 0.3) & ~harmless, 1)
        .when((finding["digits"] == 1) | (finding["words"] > 0.5) | (finding["variety"] < 0.15), 0)
        .when(harmless & ~near, 0)
    )


def train(findings: DataFrame) -> str | None:
    """The forest as an SQL expression over a struct ``f`` of features, from labelled findings.

    ``findings`` has a struct ``f`` and a ``label`` of 1 (a credential) or 0. Without findings of
    both labels there is nothing to learn, and the result is None.
    """
    order = F.xxhash64("f.secret")
    chosen = [
        findings.where(F.col("label") == k).orderBy(order, "f").limit(SAMPLE_FINDINGS) for k in (0, 1)
    ]
    sample = chosen[0].union(chosen[1]).select(F.col("label").cast("double").alias("label"), *[F.col(f"f.{n}").alias(n) for n in FEATURES])
    rows = sample.collect()
    if len({r["label"] for r in rows}) < 2:
        return None
    sample = findings.sparkSession.createDataFrame(rows, sample.schema)
    forest = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=11).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    )
    votes = [tree_expression(tree.toDebugString.splitlines()[1:]) for tree in forest.trees]
    return f"({' + '.join(votes)}) / {len(votes)}"


def tree_expression(lines: list[str]) -> str:
    """A printed decision tree as a nested CASE over the fields of ``f``."""
    line = lines.pop(0)
    if leaf := re.search(r"Predict: (\S+)", line):
        return f"{float(leaf[1])}D"
    number, limit = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = tree_expression(lines)
    lines.pop(0)  # the "Else" with the opposite condition
    return f"CASE WHEN f.{FEATURES[int(number)]} <= {float(limit)!r}D THEN {below} ELSE {tree_expression(lines)} END"


def scan_secrets(docs: DataFrame, keep: list[str], labelled: DataFrame | None = None, text: str = "text", path: str = "source") -> DataFrame:
    """Columns ``keep`` as the struct ``row``, and the text's ``secrets``.

    ``secrets`` is an array of (secret, score), each once with the score of its most telling place, in
    the order of their first places. Without ``labelled`` findings, settled credentials score 1. Null and empty texts have none. ``labelled`` findings have columns ``before``, ``secret``, ``after``,
    ``path`` and ``label``. Where neither they nor settled findings of ``docs`` can train a forest,
    only settled credentials are reported. Repeated rows and null ids are scanned like any others.
    """
    if labelled is None:
        found = docs.select(F.explode(candidates(F.col(text), F.col(path))).alias("f")).select("f", settled(F.col("f")).alias("label"))
    else:
        context = F.concat_ws("", "before", "secret", "after")
        found = labelled.select(F.explode(candidates(context, F.col("path"))).alias("f"), "secret", "label").where("f.secret = secret")
    forest = train(stored(found.where("label is not null"), "findings"))
    sure = F.transform("found", lambda f: F.struct(f["secret"].alias("secret"), F.coalesce(settled(f), F.lit(0)).cast("double").alias("score")))
    score = F.expr(f"transform(found, f -> named_struct('secret', f.secret, 'score', {forest}))") if forest else sure
    if forest and labelled is None:
        score = F.concat(score, sure)
    best = lambda scores: F.transform(
        F.array_distinct(F.transform(scores, lambda s: s["secret"])),
        lambda secret: F.array_max(F.filter(scores, lambda s: s["secret"] == secret)),
    )
    return (
        docs.select(F.struct(*keep).alias("row"), candidates(F.col(text), F.col(path)).alias("found"))
        .select("row", let(F.filter(score, lambda s: s["score"] >= LEAST_SCORE), best).alias("secrets"))
    )


def masked(text: Column, secrets: Column) -> Column:
    """``text`` with every occurrence of its secrets replaced by :data:`MASK`."""
    longest_first = F.reverse(F.array_sort(F.transform(secrets, lambda s: F.struct(F.length(s["secret"]), s["secret"].alias("secret")))))
    return F.aggregate(longest_first, text, lambda t, s: F.regexp_replace(t, places(s["secret"]), F.lit(MASK)))
