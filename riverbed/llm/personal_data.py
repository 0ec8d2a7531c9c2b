"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats that
regular expressions and check digits decide. They and secrets that a text names as such
(``password: ...``) also seed a search for identifiers without a format: the words before and
those after a seed are lexical patterns, and patterns and the identifiers that they
surround form a graph. A pattern is as reliable as what it surrounds, an identifier as its best pattern; a few rounds of scoring spread that from
the seeds, and reliable patterns then mark identifiers that no format describes.

Texts are read once. All scoring works on the stored occurrences, which hold spans and
context but no texts, and everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.components import stored

KINDS = ("email", "ip", "card", "phone", "identifier")
ROUNDS = 3
RELIABLE = 0.7
CONTEXT_CHARS = 60
#: Texts are rewritten in parts of this many characters.
PART_CHARS = 1000

# Each expression finds the same leftmost, non-overlapping matches as its plain form
# without the lookarounds, but gives up on long runs of letters or digits at once.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IDENTIFIER = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9_./+-]{4,}+"
#: What a text says before a secret.
_SECRET = r"(?i)(?:pass(?:word|wd|phrase)|secret|token|api[ _-]?key)['\"]?\s*[:=]\s*['\"]?$"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _pieces(text: Column, kind: int, pattern: str) -> Column:
    """What stands before each match, and the match; the last piece has no match.

    Of the text before a match its length and both ends are kept, which a cut leaves
    without the word that it goes through.
    """
    long = lambda gap: F.length(gap) > CONTEXT_CHARS
    head = lambda gap: F.when(long(gap), F.regexp_replace(F.left(gap, F.lit(CONTEXT_CHARS)), r"\S+$", "")).otherwise(gap)
    tail = lambda gap: F.when(long(gap), F.regexp_replace(F.right(gap, F.lit(CONTEXT_CHARS)), r"^\S+", "")).otherwise(gap)
    piece = lambda gap, hit: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("skip"), tail(gap).alias("tail"), head(gap).alias("head"), hit.alias("value")
    )
    found = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), piece)
    return F.when(F.regexp_like(text, F.lit(pattern)), found)


def _is_valid() -> Column:
    """Whether a match of a fixed format passes the checks of its kind."""
    digits, kind = _digits(F.col("value")), F.col("kind")
    return (
        F.when(kind == 1, F.regexp_like("value", F.lit(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")))
        .when(kind == 2, F.call_function("luhn_check", digits))
        .when(kind == 3, F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _contexts(before: Column, after: Column) -> Column:
    """The last two and three words before a place, and the first two and three after it."""
    words = lambda text: F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    sizes = lambda found: F.filter(F.array(F.lit(2), F.lit(3)), lambda n: F.size(found) >= n)
    left, right = words(before), words(after)
    return F.concat(
        F.transform(sizes(left), lambda n: F.concat(F.array_join(F.slice(left, -n, n), " "), F.lit(" _"))),
        F.transform(sizes(right), lambda n: F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, n), " "))),
    )


def _occurrences(rows: DataFrame) -> DataFrame:
    """Every match in ``text`` with its place, its contexts and whether it is a ``seed``.

    Places are running sums over the pieces of a text, so the work grows with the matches.
    Identifiers that touch a span of a fixed format are left out.
    """
    text = F.col("text")
    patterns = enumerate((_EMAIL, _IP, _CARD, _PHONE, _IDENTIFIER))
    found = F.flatten(F.array_compact(F.array(*(_pieces(text, kind, pattern) for kind, pattern in patterns))))
    rows = rows.select("doc", F.monotonically_increasing_id().alias("row"), found.alias("pieces"))
    rows = rows.select("doc", "row", F.posexplode("pieces").alias("n", "piece")).select("doc", "row", "n", "piece.*")
    order = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("skip") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    before = F.concat(F.coalesce(F.lag("value").over(order), F.lit("")), "tail")
    rows = rows.select("*", end.cast("int").alias("end"), before.alias("before"), F.lead("head").over(order).alias("after"))
    rows = rows.where(F.col("value").isNotNull() & _is_valid()).withColumn("start", F.col("end") - F.length("value"))

    # Both windows reach backwards: one that reaches forwards would start anew for every row.
    base, place = F.col("kind") < 4, Window.partitionBy("row").rangeBetween(Window.unboundedPreceding, 0)
    reach = F.max(F.when(base, F.col("end"))).over(place.orderBy("start"))
    following = F.min(F.when(base, F.col("start"))).over(place.orderBy(F.desc("start")))
    touched = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    rows = rows.withColumn("touched", touched).where(base | ~F.col("touched"))
    seed = base | F.regexp_like("before", F.lit(_SECRET))
    return rows.select("doc", "kind", "start", "end", "value", seed.alias("seed"), _contexts(F.col("before"), F.col("after")).alias("contexts"))


def _reliable_patterns(occurrences: DataFrame, rounds: int, reliable: float) -> DataFrame:
    """Patterns whose identifiers are mostly seeds, or follow other such patterns."""
    graph = occurrences.select("value", "seed", F.explode("contexts").alias("pattern"))
    graph = stored(graph.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "patterns")
    known = graph.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for _ in range(rounds):
        scored = graph.join(known, "value").groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
        scored = stored(scored.where("trust > 0"), "patterns")
        known = graph.join(scored, "pattern", "left").groupBy("value").agg(
            F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")
        )
    return scored.where(F.col("trust") >= reliable).select("pattern")


def personal_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS, reliable: float = RELIABLE
) -> DataFrame:
    """Find personal data in every text: one row per span.

    Returns ``doc`` (a fingerprint of id and text, see :func:`document_print`), ``kind`` (an
    index of ``KINDS``), ``start`` and ``end`` in code points, and ``value``. Rows of
    ``docs`` that are equal in id and text give their spans once. Identifiers are
    taken over from a context only where they touch no span of a fixed format.
    """
    rows = docs.select(document_print(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    rows = stored(_occurrences(rows), "occurrences")
    patterns = _reliable_patterns(rows, rounds, reliable)
    told = rows.where("kind = 4 and not seed").select("doc", "kind", "start", "end", "value", F.explode("contexts").alias("pattern"))
    told = told.join(patterns, "pattern", "left_semi").drop("pattern")
    return rows.where("seed").drop("contexts", "seed").union(told).distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of every text that has any as one array, by kind, then start."""
    span = F.struct("kind", "start", "end", "value")
    return personal_spans(docs, id_col, text_col).groupBy("doc").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def document_print(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _replacements(spans: DataFrame) -> DataFrame:
    """What to replace in each part of ``PART_CHARS`` characters: ``doc`` and ``parts``, a map from its number.

    Overlapping spans count as one of the first one's kind. A span over several parts is
    named in its first part and cut from the others.
    """
    order = Window.partitionBy("doc").orderBy("start", "end", "kind")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("fresh", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("int"))
    spans = spans.withColumn("group", F.sum("fresh").over(order))
    spans = spans.groupBy("doc", "group").agg(F.min(F.struct("start", "end", "kind")).alias("first"), F.max("end").alias("end"))
    spans = spans.select("doc", "end", "first.start", F.get(F.array(*(F.lit(f"[{kind}]") for kind in KINDS)), F.col("first.kind")).alias("name"))
    part = F.explode(F.sequence(F.expr(f"start div {PART_CHARS}"), F.expr(f"(end - 1) div {PART_CHARS}"))).alias("part")
    spans = spans.select("*", part).withColumn("at", F.col("part") * PART_CHARS)
    cut = F.struct(
        F.greatest(F.col("start") - F.col("at"), F.lit(0)).cast("int").alias("start"),
        F.least(F.col("end") - F.col("at"), F.lit(PART_CHARS)).cast("int").alias("end"),
        F.when(F.col("start") >= F.col("at"), F.col("name")).otherwise("").alias("name"),
    )
    parts = spans.groupBy("doc", "part").agg(F.array_sort(F.collect_list(cut)).alias("cuts"))
    return parts.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct(F.col("part").cast("int"), "cuts"))).alias("parts"))


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in the texts by its kind in brackets, such as ``[email]``.

    Overlapping spans are replaced as one, named after the first. All other columns
    and all rows stay as they are. Texts are rewritten in parts, so the work grows with
    their length and not with its square.
    """
    found = _replacements(personal_spans(docs, id_col, text_col)).select(F.col("doc").alias("__doc"), F.col("parts").alias("__parts"))

    def rewrite(part: Column, number: Column) -> Column:
        def step(state: Column, cut: Column) -> Column:
            between = F.substr(part, state["at"] + 1, cut["start"] - state["at"])
            return F.struct(cut["end"].alias("at"), F.concat(state["out"], between, cut["name"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        cuts = F.try_element_at("__parts", number)
        return F.coalesce(F.aggregate(cuts, start, step, lambda s: F.concat(s["out"], F.substr(part, s["at"] + 1))), part)

    text = F.col(text_col)
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PART_CHARS}}}"), F.lit(0))
    joined = docs.withColumn("__doc", document_print(id_col, text_col)).join(found, "__doc", "left")
    clean = F.when(F.col("__parts").isNull(), text).otherwise(F.array_join(F.transform(parts, rewrite), ""))
    return joined.withColumn(text_col, clean).select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how much personal data of each kind it holds, and where."""
    spans = F.coalesce("spans", F.array().cast(_SPANS))
    listed = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", F.get(F.lit(list(KINDS)), s["kind"]), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    rows = docs.select("doc_id", document_print("doc_id", "text").alias("doc")).join(find_personal_data(docs), "doc", "left")
    return rows.withColumn("spans", spans).select(
        "doc_id",
        *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(4).alias("n_identifier"),
    )
