"""Detect and redact credentials using regex patterns and randomness tests, without running Python on the executors.

Matches of three fixed patterns are always reported. In addition, each long run of key-like characters is tested
against the null hypothesis that it was drawn uniformly from its encoding's alphabet, and is reported as a secret unless
that hypothesis is rejected. The Benjamini-Hochberg procedure sets the rejection threshold, which bounds the expected
fraction of real secrets among the dismissed strings. It is applied separately to each length class, because long
strings give far stronger evidence and would otherwise loosen the threshold for short ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.bloom import join_annotations
from kerbline.llm.tables import stage, select_texts, unique_column_name

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
REDACTION_MARKER = "[REDACTED]"

# List every character: Java regex uses a lookup table for listed characters but checks ranges sequentially.
_KEY_CHAR_PATTERN = f"[{ascii_uppercase}{ascii_lowercase}{digits}+/_-]"
_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED, _MIN_ACCESS = 8, 16

# Candidate encodings, narrowest first, mapped to the character classes of their alphabets.
_ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
}
# Plain numbers and single-case words are not treated as encoded strings.
_NOT_ENCODED_PATTERN = "^(?:[^A-Za-z]*|[^a-z0-9]*|[^A-Z0-9]*)$"
# Round p-values up in steps of 1/8 on a log2 scale so that they can be ranked with a bounded-size histogram.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE = 1e-30
# Each substring call scans from the start of the string, so slice from blocks to keep texts with many secrets fast.
_BLOCK_CHARS = 1024


def _find_pattern_matches(docs: DataFrame, min_length: int) -> DataFrame:
    """Find the leftmost non-overlapping matches of each pattern.

    Returns ``doc_id``, ``kind``, ``match_start`` and ``end``, plus the secret ``value`` and its ``start`` offset. For
    assignments, ``start`` comes after the variable name.
    """
    patterns = {
        "assign": _ASSIGNMENT_PATTERN,
        "access": f"AKIA[A-Z0-9]{{{_MIN_ACCESS - 4},}}",
        "hex": "[0-9a-f]{32,}",
        "random": f"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{{min_length}}})(?={_KEY_CHAR_PATTERN}+?[0-9A-Z]){_KEY_CHAR_PATTERN}+",
    }
    # Three patterns only match within long runs of key characters, so one prefilter pass skips them for most texts.
    runs = F.array_join(
        F.regexp_extract_all(
            "text", F.lit(f"{_KEY_CHAR_PATTERN}{{{min(min_length, _MIN_ACCESS)},}}"), 0
        ),
        " ",
    )
    may_match = {
        kind: F.col("runs").rlike(pattern) for kind, pattern in patterns.items()
    }
    may_match["assign"] = F.col("text").contains(":") | F.col("text").contains("=")
    match_exprs = {
        kind: F.when(may_match[kind], F.regexp_extract_all("text", F.lit(pattern), 0))
        for kind, pattern in patterns.items()
    }
    doc_matches = select_texts(docs).withColumn("runs", runs).withColumns(match_exprs)
    kind_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("found"),
            F.when(
                F.size(kind) > 0,
                F.transform(F.split("text", pattern), lambda gap: F.length(gap)),
            ).alias("gap"),
        )
        for kind, pattern in patterns.items()
    ]
    exploded_matches = (
        doc_matches.select("doc_id", F.inline(F.array(kind_structs)))
        .selectExpr(
            "doc_id", "kind", "posexplode(arrays_zip(found, gap)) AS (number, item)"
        )
        .select("doc_id", "kind", "number", "item.*")
        .filter("found IS NOT NULL")
        .repartition("doc_id")
        .distinct()
    )
    cumulative_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    value = F.when(
        F.col("kind") == "assign", F.regexp_extract("found", _ASSIGNMENT_PATTERN, 1)
    ).otherwise(F.col("found"))
    end = F.sum(F.col("gap") + F.length("found")).over(cumulative_window)
    return (
        exploded_matches.select(
            "doc_id", "kind", "found", value.alias("value"), end.alias("end")
        )
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                "match_start": F.col("end") - F.length("found"),
            }
        )
        .drop("found")
        .filter((F.col("kind") != "assign") | (F.length("value") >= _MIN_ASSIGNED))
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > ``z``) for a standard normal, within 0.3% relative error (Börjesson and Sundberg, 1979)."""
    tail = (
        F.exp(-z * z / 2)
        / F.sqrt(2 * F.pi())
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z < 0, 1 - tail).otherwise(tail)


def _chi_squared_z(bins_expr: str) -> Column:
    """Return the z-score (Wilson-Hilferty) of a chi-squared uniformity test over the alphabet bins in ``bins_expr``."""
    statistic = F.expr(
        f"""aggregate({bins_expr}, 0D, (total, cell) ->
            total + pow(n - length(translate(symbols, cell, '')), 2) / (n * length(cell) / length(alphabet))) - n"""
    )
    degrees_of_freedom = F.size(F.expr(bins_expr)) - 1
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _runs_z() -> Column:
    """Return the z-score of a runs test on character classes.

    A positive score means fewer runs than expected by chance, which is typical of words and numbers.
    """
    p_same_pair, p_same_triple = (
        F.expr(
            f"aggregate(classes, 0D, (total, cell) -> total + pow(length(cell) / length(alphabet), {power}))"
        )
        for power in (2, 3)
    )
    n_pairs = F.col("n") - 1
    transitions = F.regexp_count("symbols", F.lit("[0-9]+|[A-Z]+|[a-z]+|[+/]+")) - 1
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair * p_same_pair
    )
    return (n_pairs * (1 - p_same_pair) - transitions) / F.sqrt(variance)


def _serial_z() -> Column:
    """Return the z-score of the lag-1 serial correlation of the symbols' alphabet indices."""
    return F.expr("""aggregate(
            transform(split(symbols, ''), symbol -> instr(alphabet, symbol) - (length(alphabet) + 1) / 2),
            named_struct('previous', 0D, 'total', 0D),
            (state, place) -> named_struct('previous', place, 'total', state.total + state.previous * place)
        ).total / ((pow(length(alphabet), 2) - 1) / 12 * sqrt(n - 1))""")


def score_randomness(candidates: DataFrame) -> DataFrame:
    """Add the ``encoding`` and ``p_value`` of each ``value``, dropping rows that match no known encoding.

    Applies chi-squared tests over symbols and character classes, a runs test and a serial correlation test. The tests
    are not independent, so they are combined with Simes' method. A small ``p_value`` is evidence against randomness.
    """
    symbols = F.translate("value", "-_", "+/")
    encoding = F.coalesce(
        *[
            F.when(symbols.rlike(f"^[{''.join(charsets)}]{{3,}}$"), name)
            for name, charsets in _ENCODINGS.items()
        ]
    )
    classes = F.coalesce(
        *[
            F.when(F.col("encoding") == name, F.lit(list(charsets)))
            for name, charsets in _ENCODINGS.items()
        ]
    )
    z_scores = {
        "symbol_z": _chi_squared_z("split(alphabet, '')"),
        "class_z": _chi_squared_z("classes"),
        "runs_z": _runs_z(),
        "serial_z": F.abs(_serial_z()),
    }
    p_values = F.array(
        [
            _normal_tail(F.col(name)) * (2 if name == "serial_z" else 1)
            for name in z_scores
        ]
    )
    adjusted = F.transform(
        F.sort_array(p_values), lambda p, rank: p * len(z_scores) / (rank + 1)
    )
    return (
        candidates.withColumns(
            {
                "symbols": symbols,
                "n": F.length("value").cast("double"),
                "encoding": encoding,
            }
        )
        .filter(
            F.col("encoding").isNotNull() & ~F.col("value").rlike(_NOT_ENCODED_PATTERN)
        )
        .withColumn("classes", classes)
        .withColumn("alphabet", F.array_join("classes", ""))
        .withColumns(z_scores)
        .select(
            *candidates.columns,
            "encoding",
            F.least(F.array_min(adjusted), F.lit(1.0)).alias("p_value"),
        )
    )


def filter_random_candidates(
    scored: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows for which Benjamini-Hochberg, applied per length class, does not reject the randomness hypothesis."""
    log2_p = (
        F.ceil(F.log2(F.greatest("p_value", F.lit(_MIN_P_VALUE))) * _STEPS_PER_HALVING)
        / _STEPS_PER_HALVING
    )
    binned = scored.withColumns(
        {
            "length_class": F.floor(F.log2(F.length("value"))),
            "level": F.pow(2.0, log2_p),
        }
    )
    length_window = Window.partitionBy("length_class")
    cumulative_fraction = F.sum("count").over(length_window.orderBy("level")) / F.sum(
        "count"
    ).over(length_window)
    # Safe to broadcast: one row per power-of-two length class, so at most 31 rows.
    thresholds = (
        binned.groupBy("length_class", "level")
        .count()
        .withColumn("share", cumulative_fraction)
        .filter(F.col("level") <= false_discovery_rate * F.col("share"))
        .groupBy("length_class")
        .agg(F.max("level").alias("bar"))
    )
    with_thresholds = binned.join(F.broadcast(thresholds), "length_class", "left")
    return with_thresholds.filter("bar IS NULL OR level > bar").select(*scored.columns)


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains a secret. Duplicate rows are counted once.

    Each span has a ``start`` and an exclusive ``end`` in code points, and one of these ``kind`` values:

    - 'assign': a value of eight or more characters assigned to a name such as password.
    - 'access': an access key ID.
    - 'hex': 32 or more hex digits.
    - 'random': ``min_length`` or more key-like characters that pass the randomness tests and are not contained in
      another span.

    Spans are sorted by ``start``, then by ``rank``, the kind's position in ``KINDS``. ``reach`` is the maximum ``end``
    of the preceding spans. ``match_start`` is the offset of the full match: the variable name for 'assign', and
    ``start`` for the other kinds.
    """
    matches = stage(_find_pattern_matches(docs, min_length))
    scored = stage(score_randomness(matches.filter("kind = 'random'")))
    secrets = matches.filter("kind <> 'random'").unionByName(
        filter_random_candidates(scored, false_discovery_rate).select(*matches.columns)
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "rank", "kind", "end", "reach", "match_start")
    return (
        secrets.withColumn("rank", F.array_position(F.lit(list(KINDS)), F.col("kind")))
        .withColumn("reach", F.coalesce(F.max("end").over(preceding_window), F.lit(0)))
        .filter((F.col("kind") != "random") | (F.col("end") > F.col("reach")))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Extract the code points in ``[start, end)`` from a text stored as fixed-size ``blocks``."""
    first_block, last_block = (
        F.floor(pos / _BLOCK_CHARS).cast("int") for pos in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substr(block_text, start % _BLOCK_CHARS + 1, end - start)


def redact_secrets(docs: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``.

    Texts without secrets, including nulls, are unchanged. If ``n_chars`` is present, it is recomputed for redacted
    texts. Rows with a null ``doc_id`` are dropped.
    """
    spans_name = unique_column_name(docs, "spans")
    blocks_name = unique_column_name(docs, "blocks")
    spans = F.col(spans_name)
    blocks = F.col(blocks_name)
    text = F.col("text")

    def redact_span(span: Column) -> Column:
        prefix = _substring_from_blocks(blocks, span["reach"], span["start"])
        return F.when(span["start"] >= span["reach"], F.concat(prefix, F.lit(marker)))

    suffix = _substring_from_blocks(
        blocks, F.array_max(spans["end"]), F.size(blocks) * _BLOCK_CHARS
    )
    redacted = F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)
    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    secrets = stage(find_secrets(docs).toDF("doc_id", spans_name))
    df = join_annotations(docs.filter(F.col("doc_id").isNotNull()), secrets, "left")
    df = df.withColumn(blocks_name, F.when(spans.isNotNull(), text_blocks))
    df = df.withColumn("text", F.when(spans.isNull(), text).otherwise(redacted))
    if "n_chars" in docs.columns:
        redacted_length = F.length(text).cast(docs.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars",
            F.when(spans.isNull(), F.col("n_chars")).otherwise(redacted_length),
        )
    return df.select([F.col(f"`{column}`") for column in docs.columns])
