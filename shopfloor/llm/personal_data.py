"""Finding personal data: fixed patterns, and other identifiers by weak supervision.

E-mail and IP addresses, card and phone numbers are found by pattern and
always reported. Any other word with a digit in it may be an identifier too, and
so may numbers written in groups and words set as a password: a token, an
account, a document number. There are no labels for those, so a few
simple labelers vote: one on the word's shape, one on a gazetteer of words
before it, one on the way it is set, one on harmless numbers. Expectation
maximisation weighs the labelers by how well they agree, and a logistic
regression on the words' features learns from the result, so it also judges
words on which all labelers abstain.

All work on texts is done with SQL functions. The driver sees counts of vote
patterns only, of which there are at most 3 to the power of the labelers.
"""

from __future__ import annotations

from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.lines import identity
from shopfloor.session import shared_dir

#: Kinds in the order in which spans with one start are listed. Runs can only
#: start where the run before ended, so long texts take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a match must have besides; digits are the match without anything else.
CHECKS = {
    "email": "true",
    "ip": "forall(split(match, '[.]'), part -> length(ltrim('0', part)) <= 3 AND int(right(part, 3)) <= 255)",
    "card": "length(digits) BETWEEN 12 AND 19 AND luhn_check(digits)",
    "phone": "length(digits) BETWEEN 9 AND 15",
}
#: Candidates for other identifiers, all from the start of a word: an account or number written in groups, a word with
#: a digit, and whatever is set as a password, digits or not.
SECRET = "(?i:password|passwort|passwd|pwd|secret|token|credential)"
OTHER = (r"(?<![^\x20\x09-\x0D])(?:[A-Z]{2}[0-9]{2}(?:\x20[A-Z0-9]{4}){2,7}+(?:\x20[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
         r"|[0-9]{2,4}(?:\x20[0-9]{2,4}){2,8}+(?![A-Za-z0-9])"
         r"|[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"
         rf"|(?<=[:=]\x20)(?<={SECRET}\x20?[:=]\x20)[^\x20\x09-\x0D]{{6,}}+"
         rf"|{SECRET}[:=][^\x20\x09-\x0D]{{6,}}+)")
#: Forms that identifiers have: social security and account numbers, long hexadecimal or mixed keys.
FORMS = ("[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|^[A-Z]{2}[0-9]{2}( [A-Z0-9]{4}){2}|[0-9a-fA-F]{16,}"
         "|(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}")
#: Words that announce an identifier.
GAZETTEER = ("password passwort passwd secret token key apikey api_key credential login user account konto iban bic ssn passport "
             "license licence card phone tel mobile fax email id").split()

#: 1: an identifier, 0: none, null: no opinion.
LABELERS = {
    "shape": f"CASE WHEN match RLIKE '{FORMS}' THEN 1 WHEN length(digits) BETWEEN 1 AND 3 THEN 0 END",
    "gazetteer": f"CASE WHEN lower(before) RLIKE '\\\\b({'|'.join(GAZETTEER)})\\\\b[^a-z]*$' THEN 1 WHEN before RLIKE '[a-z] $' THEN 0 END",
    "setting": r"""CASE WHEN before RLIKE '[=:] ?["\']?$' OR match RLIKE '^[A-Za-z_]+[=:].{8,}' THEN 1 WHEN match RLIKE '^[(]?[0-9]+[).,;:%]*$' THEN 0 END""",
    "harmless": r"CASE WHEN match RLIKE '^[^0-9]?([12][0-9]{3}|[0-9]{1,3}([.,][0-9]+)*)[^0-9]*$' THEN 0 WHEN length(digits) > 8 THEN 1 END",
}
FEATURES = {
    "formed": f"double(match RLIKE '{FORMS}')",
    "secret": f"double(match RLIKE '^{SECRET}[:=]' OR before RLIKE '{SECRET} ?[:=] ?$')",
    "long": "double(length(match) >= 12)", "digits": "double(length(digits) >= 6)", "mixed": "double(match RLIKE '[A-Za-z][0-9]|[0-9][A-Za-z]')",
    "quoted": "double(match RLIKE '[\"\\']' OR before RLIKE '[\"\\']$')", "assigned": "double(before RLIKE '[=:] ?.?$' OR match RLIKE '[=:]')",
    "announced": f"double(lower(before) RLIKE '\\\\b({'|'.join(GAZETTEER)})\\\\b[^a-z]*$')",
}


def matches(rows: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """doc, kind, match, digits, before, start, end of each leftmost, non-overlapping match, by code points."""
    found = [F.expr(f"""zip_with(regexp_extract_all(text, r'{p}', 0), split(text, r'{p}', -1),
                        (match, gap) -> named_struct('kind', '{kind}', 'match', match, 'gap', length(gap), 'before', right(gap, 24)))""")
             for kind, p in patterns.items()]
    # outer: a plain explode would add a filter that searches all texts once more
    exploded = rows.select("doc", F.posexplode_outer(F.flatten(F.array(*found))).alias("place", "found")).where("found.match IS NOT NULL")
    before = "OVER (PARTITION BY doc, found.kind ORDER BY place)"
    return (exploded.distinct().selectExpr("doc", "found.*", f"sum(found.gap + length(found.match)) {before} AS end")
                    .selectExpr("doc", "kind", "match", "before", "end - length(match) AS start", "end",
                                "regexp_replace(match, '[^0-9]', '') AS digits"))


def reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """Expectation maximisation over counted vote patterns: the probability that a pattern marks an identifier."""
    labelers = range(len(LABELERS))
    belief = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v is not None for v in votes)) for votes, _ in patterns}
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        true = sum(belief[v] * n for v, n in patterns)
        share = min(0.99, max(0.01, true / total))
        said = {}
        for k in labelers:  # how often labeler k says each thing of identifiers and of other words
            for vote in (1, 0, None):
                yes = sum(belief[v] * n for v, n in patterns if v[k] == vote)
                no = sum((1 - belief[v]) * n for v, n in patterns if v[k] == vote)
                said[k, vote] = (yes + 1) / (true + 3), (no + 1) / (total - true + 3)
        for votes, _ in patterns:
            yes = share * prod(said[k, votes[k]][0] for k in labelers)
            no = (1 - share) * prod(said[k, votes[k]][1] for k in labelers)
            belief[votes] = yes / (yes + no)
    return belief


def identifiers(words: DataFrame) -> DataFrame:
    """Those of ``words`` that the classifier takes for identifiers."""
    cells = words.groupBy(*LABELERS, *FEATURES).count().collect()
    counted: dict[tuple[int | None, ...], int] = {}
    for cell in cells:
        votes = tuple(cell[k] for k in LABELERS)
        counted[votes] = counted.get(votes, 0) + cell["count"]
    if not cells:
        return words
    belief = reliabilities(list(counted.items()))
    taught = [(*(cell[f] for f in FEATURES), label, cell["count"] * (p if label else 1 - p))
              for cell in cells for p in (belief[tuple(cell[k] for k in LABELERS)],) for label in (1.0, 0.0)]
    schema = ", ".join(f"{c} double" for c in (*FEATURES, "label", "weight"))
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        words.sparkSession.createDataFrame(taught, schema).coalesce(1))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(table)
    logit = sum((F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return words.where(logit > 0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (start, kind, end, base), for every row of ``docs`` (doc_id, text).

    Offsets are in characters, the end exclusive. Spans are ordered by start,
    then by kind as in ``PATTERNS``, identifiers of other kinds ("id") last;
    those never overlap the others. Null and blank texts have none. Rows equal
    in id and text get equal spans.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text").withColumn("doc", identity())
    checks = F.expr("CASE kind " + " ".join(f"WHEN '{kind}' THEN {check}" for kind, check in CHECKS.items()) + " END")
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    base = matches(rows, PATTERNS).where(checks).select("doc", "start", order.cast("int").alias("order"), "kind", "end")
    words = (matches(rows, {"id": OTHER})
             .select("doc", "start", "end", *(F.expr(e).cast("int").alias(k) for k, e in LABELERS.items()),
                     *(F.expr(e).alias(k) for k, e in FEATURES.items())).checkpoint())
    other = identifiers(words).select("doc", "start", F.lit(len(PATTERNS) + 1).alias("order"), F.lit("id").alias("kind"), "end")
    spans = (base.union(other)
             .withColumn("reached", F.expr("max(IF(kind != 'id', end, 0)) OVER (PARTITION BY doc ORDER BY start, order ROWS UNBOUNDED PRECEDING)"))
             .withColumn("next", F.expr("min(IF(kind != 'id', start, NULL)) OVER (PARTITION BY doc ORDER BY start DESC, order DESC ROWS UNBOUNDED PRECEDING)"))
             .where("kind != 'id' OR (reached <= start AND coalesce(next >= end, true))")
             .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "order", "kind", "end"))).alias("spans")))
    return rows.select("doc_id", "doc").join(spans, "doc", "left").select("doc_id", F.expr(
        "transform(coalesce(spans, array()), s -> named_struct('start', s.start, 'kind', s.kind, 'end', s.end, 'base', s.kind != 'id')) AS spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select("doc_id", *(F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}") for k in PATTERNS),
                        F.sha2(F.expr(joined.format("filter(spans, s -> s.base)")), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))
