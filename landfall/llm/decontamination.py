"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Each text is converted to a template by replacing those slots with typed placeholders:

    Tom walks 5 km to see Ann      ->  <name> walks <num> <unit> to see <name>

Sliding windows over the templates are hashed and joined. Windows that match at the same offset form
an alignment, which counts only if its slots are consistent: a value repeated in the item is also
repeated in the document, and distinct names stay distinct. Windows of the literal lower-cased
tokens are joined too, and those matches always count. Only DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    trim,
    xxhash64,
)

from landfall.llm.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    join_doc_results,
    unpack_row,
)
from landfall.operators.joins import broadcast_if_small
from landfall.operators.rows import union_by_name
from landfall.sources.scratch import materialize, workspace

# English words that are capitalised at the start of a sentence without being names.
FUNCTION_WORDS = """
    a about after all an and are as at be before but by can did do does each every find for from
    he her his how i if in is it its no not of on or she so that the their then there these they
    this to was we were what when where which while who why will with you""".split()
# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion""".split()
# Units of length, mass, volume, time, speed, currency and proportion, in the singular.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l liter litre cup pint gallon second sec minute min hour hr day week month year mph kph
    cent dollar euro rupee yen percent degree""".split()

TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,:/][0-9]++)*+|[%\p{Sc}]"
# The next four patterns expect every token to have a space on either side.
NUMBER_PATTERN = rf" (?:[0-9][^ ]*+|(?i:{'|'.join(NUMBER_WORDS)})(?= ))"
UNIT_PATTERN = rf"<num> (?i:{'|'.join(UNITS)})[sS]?(?= )"
NAME = rf" (?=\p{{Lu}}\p{{M}}*+\p{{Ll}})(?!(?i:{'|'.join(FUNCTION_WORDS)}) )[^ ]++"
UNIT_SYMBOL_PATTERN = r" [%\p{Sc}]"
PLACEHOLDERS = {
    NUMBER_PATTERN: " <num>",
    UNIT_PATTERN: "<num> <unit>",
    NAME: " <name>",
    UNIT_SYMBOL_PATTERN: " <unit>",
}

MIN_WINDOW = 4


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Flag documents that match at least ``min_tokens`` tokens of an item, or all of a shorter one.

    ``benchmark`` has the columns ``item_id`` and ``text``. Punctuation and whitespace are ignored,
    and lower- or upper-cased copies are detected too. Adds these columns:

    - ``contaminated`` and ``item_ids``: whether any item matched, and the sorted matching ids;
    - ``matched_tokens``: the maximum number of tokens matched for a single item;
    - ``reparameterised``: whether an item matched with different numbers, names or units.

    No rows are dropped. Null or empty texts are never flagged, and long texts are not truncated.
    An item shorter than ``window_size`` forms one window, and items under four tokens are ignored.
    A verbatim window match counts regardless of the slot values in or around it. When values
    differ, a window that is mostly placeholders counts only if it contains a literal word and is
    aligned with a window that counts on its own. Duplicate rows and items do not affect the result.
    An item with a null id flags a document but is omitted from ``item_ids``.
    """
    with workspace(docs.sparkSession) as store:
        windows = store(_build_benchmark_windows(benchmark, window_size))
        widths = [
            width for (width,) in windows.select("width").distinct().collect()
        ] or [window_size]
        keys = broadcast_if_small(windows.select("key", "window"))
        token_forms = explode(array("template", "literal"))
        templates = _add_templates(select_with_doc_key(docs, "text")).withColumn(
            "spelled", token_forms
        )
        matches = union_by_name(
            _explode_windows(templates, width).join(keys, "key") for width in widths
        )
        window_tokens = "slice(tokens, at + 1, width) AS found"
        matches = store(
            matches.selectExpr(*DOC_KEY_COLUMNS, "window", "at", window_tokens)
        )
        doc_results = materialize(
            _aggregate_matches(matches.join(windows, "window"), min_tokens)
        )

    result_columns = {
        "contaminated": "item_ids IS NOT NULL",
        "item_ids": "coalesce(item_ids, array())",
        "matched_tokens": "coalesce(matched_tokens, 0)",
        "reparameterised": "coalesce(reparameterised, false)",
    }
    return unpack_row(join_doc_results(docs, doc_results), result_columns)


def to_template(tokens: Column) -> Column:
    """Return the lower-cased tokens, with slots replaced by ``<num>``, ``<unit>`` or ``<name>``."""
    padded_text = concat(lit(" "), array_join(tokens, " "), lit(" "))
    for pattern, placeholder in PLACEHOLDERS.items():
        padded_text = regexp_replace(padded_text, pattern, placeholder)
    return split(lower(trim(padded_text)), " ")


def _add_templates(df: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)
    return (
        df.withColumn("tokens", tokens)
        .withColumn("template", to_template(col("tokens")))
        .withColumn("literal", split(lower(array_join("tokens", " ")), " "))
        .drop("text")
    )


def _explode_windows(templates: DataFrame, width: int) -> DataFrame:
    """Return one row per window: offset ``at``, ``width`` and a ``key`` hashed from ``spelled``."""
    starts = f"CASE WHEN size(tokens) >= {width} THEN sequence(0, size(spelled) - {width}) END"
    hash_args = ", ".join(f"spelled[at + {offset}]" for offset in range(width))
    return templates.selectExpr("*", f"explode({starts}) AS at").selectExpr(
        "*", f"{width} AS width", f"xxhash64({hash_args}) AS key"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build windows for each item's original text and its lower-cased form (no name slots).

    Each window is emitted once with ``kind`` set to ``literal`` and once as a template, which is
    ``weak`` if it is mostly placeholders and ``telling`` otherwise. Placeholder-only templates are
    dropped because they would match any list of numbers or names.
    """
    if window_size < MIN_WINDOW:
        raise ValueError(
            f"a window must have at least {MIN_WINDOW} tokens, not {window_size}"
        )
    forms = benchmark.selectExpr(
        "item_id", "explode(array(text, lower(text))) AS text"
    ).distinct()
    items = _add_templates(forms.withColumn("form", xxhash64("text")))
    items = items.selectExpr(
        "*", "stack(2, false, template, true, literal) AS (verbatim, spelled)"
    )
    windows = union_by_name(
        _explode_windows(
            items.filter(f"least(size(tokens), {window_size}) = {width}"), width
        )
        for width in range(MIN_WINDOW, window_size + 1)
    )
    slots = """transform(sequence(at, at + width - 1), position -> named_struct(
        'position', position, 'type', template[position], 'value', lower(tokens[position])))"""
    n_placeholders = (
        "size(filter(slice(template, at + 1, width), part -> startswith(part, '<')))"
    )
    kind = f"if(verbatim, 'literal', if(2 * {n_placeholders} <= width, 'telling', 'weak')) AS kind"
    item_columns = ["item_id", "form", "size(tokens) AS item_tokens"]
    return (
        windows.filter(f"verbatim OR {n_placeholders} < width")
        .selectExpr(*item_columns, "width", "key", kind, f"{slots} AS slots")
        .withColumn("window", monotonically_increasing_id())
    )


def _aggregate_matches(matches: DataFrame, min_tokens: int) -> DataFrame:
    """Validate each alignment's slots and aggregate consistent alignments by item and document.

    Each alignment is checked both as a whole and per window kind, so a slot conflict in one kind
    does not invalidate a match in another.
    """
    group_keys = [*DOC_KEY_COLUMNS, "item_id", "form", "item_tokens"]
    shift = "at - slots[0].position AS shift"
    scope = "explode(array(kind, 'whole')) AS scope"
    slot_values = matches.selectExpr(
        *group_keys, shift, "kind", "found", "posexplode(slots) AS (i, slot)"
    ).selectExpr(
        *group_keys, "shift", "kind", "slot.*", "lower(found[i]) AS filler", scope
    )

    def count_distinct(columns: str, condition: str) -> str:
        return f"size(collect_set(struct({columns})) FILTER (WHERE {condition}))"

    is_slot = "startswith(type, '<')"
    is_name = "type = '<name>'"
    alignments = slot_values.groupBy(*group_keys, "shift", "scope").agg(
        collect_set("position").alias("positions"),
        expr("bool_or(value <> filler) AS changed"),
        expr("bool_or(kind <> 'weak') AS anchored"),
        expr(
            f"""{count_distinct("value, filler", is_slot)} = {count_distinct("value", is_slot)}
            AND {count_distinct("value, filler", is_name)} = {count_distinct("filler", is_name)} AS consistent"""
        ),
    )
    return (
        alignments.filter("consistent AND anchored")
        .groupBy(*group_keys)
        .agg(
            expr("size(array_distinct(flatten(collect_set(positions)))) AS matched"),
            bool_or("changed").alias("changed"),
        )
        .filter(f"matched >= least(item_tokens, {min_tokens})")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched").alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
        )
    )
