"""Replace personal data with realistic surrogates, using only Spark SQL functions.

Mentions that differ only in case or separators (or accents, for names) are one *entity*, which maps
to one surrogate across the corpus. A keyed hash samples the surrogate from the values of the
entity's format. Card numbers and IBANs get valid check digits, and IP addresses valid octets. A
known given name maps to another of the same script and gender; any other name gets a suffix
consistent with its titles or its original suffix.

A surrogate that collides with a real entity in the corpus or another surrogate is resampled. If
collisions persist, the format is saturated and small enough to enumerate, so its unused values are
assigned in keyed-hash order. A surrogate grows by one character only when no unused value remains.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from kinsift.llm import entities, formats
from kinsift.llm.columns import nested_literal, let
from kinsift.llm.formats import SEPARATOR, SIGNIFICANT, extract_significant_chars
from kinsift.llm.groups import save_key_summary
from kinsift.operators.numbering import with_row_number
from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import Workspace, leaving_no_scratch, save

# Each failed attempt multiplies an entity's enumeration budget by this factor. Enumeration
# therefore starts once a format is over a quarter full, and costs a few values per entity.
_CANDIDATES_PER_FAILURE = 4

_VALUES_PER_ROW = 4096

_ENTITY_KEY = ["kind", "value"]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates and add the mention count as ``n_entities``.

    The same ``key`` maps an entity to the same surrogate in every run, unless a collision or title
    is added or removed. The query plan contains a digest as sensitive as the key, so protect the
    event logs too. The result reads a scratch copy of ``docs``, which ``leaving_no_scratch`` frees.
    The corpus is scanned once, and only documents with a mention are shuffled. Mentions of a skewed
    entity found in most documents, such as an address in a footer, are distributed across tasks.

    Texts that are null, empty or free of personal data are unchanged, and long texts are processed
    in full. Each input row produces one output row, regardless of id. Other columns are preserved,
    but an existing ``n_entities`` is overwritten. Empty input returns no rows.
    """
    secret = hashlib.sha256(key.encode()).hexdigest()
    scanned = docs.drop("n_entities").select(
        monotonically_increasing_id().alias("serial"),
        struct("*").alias("row"),
        entities.has_entity(col("text")).alias("has_entity"),
    )
    scanned = save(scanned, partition_by=["has_entity"]).rows
    text = col("row.text")
    pattern = col("pattern")
    affected = scanned.filter("has_entity")
    affected = affected.withColumn(
        "pattern", entities.build_mention_pattern(entities.extract_names(text))
    )

    with Workspace() as workspace:
        matches = posexplode(regexp_extract_all(text, pattern, 0)).alias(
            "place", "mention"
        )
        with_titles = affected.withColumns(
            {g: entities.extract_titled_names(text, g) for g in ("female", "male")}
        )
        gender_vote = "int(array_contains(female, mention)) - int(array_contains(male, mention)) AS gender"
        raw_mentions = with_titles.select("*", matches).selectExpr(
            "serial", "place", "mention", gender_vote
        )
        mentions = workspace.save(_with_entity_columns(raw_mentions)).rows
        aggregations = count("*").alias("count"), F.sum("gender").alias("gender")
        assigned = _assign_surrogates(
            mentions.groupBy(*_ENTITY_KEY).agg(*aggregations), secret, workspace
        )
        surrogates = save_key_summary(workspace, assigned, "count")
        replacement = struct("place", _apply_mention_format().alias("text"))
        by_row = surrogates.attach(mentions, _ENTITY_KEY, spread_by=["serial"]).groupBy(
            "serial"
        )
        replacements = save(
            by_row.agg(sort_array(collect_list(replacement)).alias("new"))
        ).rows

    new_text = _interleave(split(text, pattern), "new.text")
    rewritten = affected.join(replacements, "serial", "left").select(
        col("row").withField("text", new_text).alias("row"),
        coalesce(array_size("new"), lit(0)).cast("long").alias("n_entities"),
    )
    unchanged = scanned.filter("NOT has_entity").select("row", lit(0).cast("long"))
    return rewritten.union(unchanged).select("row.*", "n_entities")


def _with_entity_columns(mentions: DataFrame) -> DataFrame:
    """Split each mention into ``head``, ``body`` and ``tail``, and normalise the body as ``value``."""
    parts = mentions.select("*", inline(array(entities.parse_mention(col("mention")))))
    body_length = length("mention") - length("head") - length("tail")
    body = substr("mention", length("head") + 1, body_length)
    normalised = regexp_replace(lower(body), SEPARATOR, "")
    kind = col("kind")
    value = when(kind == "ipv4", body).when(
        kind == entities.NAME.name, entities.normalise_text(normalised)
    )
    value = value.otherwise(normalised)
    return parts.withColumns({"body": body, "value": value}).drop("mention")


def _assign_surrogates(
    distinct_entities: DataFrame, secret: str, workspace: Workspace
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity."""
    name_mapping = nested_literal(
        _build_given_name_mapping(secret), "map<string, string>"
    )
    mapped_name = when(col("kind") == entities.NAME.name, name_mapping[col("value")])
    initial_columns = {"surrogate": mapped_name, "n_added": lit(0), "n_failed": lit(0)}
    n_pending = count_if(col("surrogate").isNull())
    steps = [
        workspace.save(distinct_entities.withColumns(initial_columns), n_open=n_pending)
    ]
    given_names = distinct_entities.sparkSession.range(1, numPartitions=1).select(
        explode(map_keys(name_mapping))
    )
    reserved = (
        steps[0]
        .rows.select(entities.normalise_text(col("value")).alias("surrogate"))
        .union(given_names)
    )

    while steps[-1].figures["n_open"]:
        pending = steps[-1].rows.filter("surrogate IS NULL")
        pending = pending.withColumn("format", formats.infer_entity_format())
        with leaving_no_scratch() as save_result:
            candidates = _propose_surrogates(
                pending, reserved, secret, may_list=len(steps) > 1
            )
            resolved = _resolve_collisions(candidates.drop("format"), reserved)
            steps.append(workspace.keep(save_result(resolved, n_open=n_pending)))
        reserved = reserved.union(steps[-1].rows.select("surrogate").dropna())
    assigned = reduce(DataFrame.unionByName, (step.rows for step in steps))
    return assigned.filter("surrogate IS NOT NULL").select(
        *_ENTITY_KEY, "count", "surrogate"
    )


def _propose_surrogates(
    pending: DataFrame, reserved: DataFrame, secret: str, may_list: bool
) -> DataFrame:
    """Add a candidate ``surrogate`` to each ``pending`` entity, or null if its format is exhausted."""
    sampled = pending.withColumn(
        "surrogate",
        let(_keyed_digest(secret, "n_added", "n_failed"), _generate_surrogate),
    )
    if not may_list:
        return sampled
    format_key = xxhash64("kind", "format").alias("format_key")
    enumeration_budget = F.sum(F.pow(_CANDIDATES_PER_FAILURE, "n_failed")).alias(
        "worth_listing"
    )
    n_values = aggregate(formats.alphabet_sizes(), lit(1.0), lambda acc, n: acc * n)
    format_sizes = (
        pending.groupBy("kind", "format")
        .agg(enumeration_budget)
        .withColumn("n_values", n_values)
    )
    saturated_formats = save(
        format_sizes.filter("n_values <= worth_listing").select("*", format_key)
    )
    if not saturated_formats.n_rows:
        return sampled

    def rank_by_digest(df: DataFrame) -> DataFrame:
        return with_row_number(df, "format_key", [_keyed_digest(secret)], "nth")

    unused_values = _enumerate_format_values(saturated_formats.rows).join(
        reserved.toDF("value"), "value", "left_anti"
    )
    ranked_values = rank_by_digest(unused_values).selectExpr(
        "format_key", "nth", "value AS surrogate"
    )
    requests = pending.drop("surrogate").select("*", format_key)
    requests = rank_by_digest(
        requests.join(saturated_formats.rows, "format_key", "left_semi")
    )
    allocated = requests.join(ranked_values, ["format_key", "nth"], "left").select(
        *sampled.columns
    )
    return sampled.join(
        saturated_formats.rows, ["kind", "format"], "left_anti"
    ).unionByName(allocated)


def _resolve_collisions(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """Assign each surrogate to its first candidate; ``reserved`` values sort first, blocking reuse."""
    window = Window.partitionBy("surrogate").orderBy(*_ENTITY_KEY)
    accepted_surrogate = when(row_number().over(window) == 1, col("surrogate"))
    combined = candidates.filter("surrogate IS NOT NULL").unionByName(
        reserved, allowMissingColumns=True
    )
    attempted = combined.withColumns(
        {"surrogate": accepted_surrogate, "n_failed": col("n_failed") + 1}
    )
    lengthened = candidates.withColumns(
        {"n_added": col("n_added") + 1, "n_failed": lit(0)}
    )
    return attempted.filter("kind IS NOT NULL").union(
        lengthened.filter("surrogate IS NULL")
    )


def _keyed_digest(secret: str, *extra_columns: str) -> Column:
    """Hash each row's entity and ``extra_columns`` into a digest keyed by ``secret``."""
    parts = [col(name).cast("string") for name in (*extra_columns, *_ENTITY_KEY)]
    inner_digest = sha2(concat_ws("\0", lit(secret), *parts), 256)
    return sha2(concat(lit(secret), inner_digest), 256)


def _generate_surrogate(seed: Column) -> Column:
    symbol_indices = transform(
        formats.alphabet_sizes(), lambda n, i: pmod(xxhash64(seed, i), n)
    )
    return formats.render_value(symbol_indices)


def _enumerate_format_values(saturated_formats: DataFrame) -> DataFrame:
    """Generate each format's values by mixed-radix decoding, distributing a format across tasks."""
    last_index = "bigint(n_values) - 1"
    range_starts = saturated_formats.selectExpr(
        "*", f"explode(sequence(0, {last_index}, {_VALUES_PER_ROW})) AS first"
    )
    numbered = range_starts.repartition(
        get_shuffle_partitions(saturated_formats.sparkSession)
    ).selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_VALUES_PER_ROW - 1}, {last_index}))) AS number",
    )
    digits = """aggregate(
        n_symbols,
        named_struct('rest', number, 'picks', cast(array() AS array<bigint>)),
        (so_far, n) -> named_struct(
            'rest', so_far.rest div n, 'picks', array_append(so_far.picks, so_far.rest % n))
    ).picks"""
    value = formats.render_value(expr(digits)).alias("value")
    return numbered.withColumn("n_symbols", formats.alphabet_sizes()).select(
        "format_key", "kind", value
    )


def _build_given_name_mapping(secret: str) -> dict[str, str]:
    """Permute each list of given names as one keyed cycle: one-to-one, with no fixed points.

    Adjacent names have different initials, so variants such as Maria and Marie never map to each other.
    """
    mapping = {}
    for names in entities.GIVEN_NAMES.values():
        for attempt in itertools.count():
            key = f"{secret} {attempt}".encode()
            cycle = sorted(
                names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
            )
            pairs = list(zip(cycle, cycle[1:] + cycle[:1]))
            if all(name[0] != next_name[0] for name, next_name in pairs):
                break
        mapping |= {
            entities.normalise_name(name): next_name.lower()
            for name, next_name in pairs
        }
    return mapping


def _apply_mention_format() -> Column:
    """Format ``surrogate`` with the separators, case, head and tail of the mention it replaces."""
    body = col("body")
    surrogate = col("surrogate")

    def match_case(old: Column, new: Column) -> Column:
        is_upper = coalesce(old, right(body, lit(1))).rlike(r"\p{Lu}")
        return when(is_upper, upper(new)).otherwise(new)

    chars = zip_with(
        extract_significant_chars(body),
        extract_significant_chars(surrogate),
        match_case,
    )
    formatted = concat("head", _interleave(split(body, SIGNIFICANT), chars), "tail")
    return when(col("kind") == "ipv4", surrogate).otherwise(formatted)


def _interleave(segments: Column, replacements: Column | str) -> Column:
    pairs = zip_with(
        segments, coalesce(replacements, array()), lambda a, b: concat_ws("", a, b)
    )
    return array_join(pairs, "")
