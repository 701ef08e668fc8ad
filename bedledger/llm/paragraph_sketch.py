"""Document fingerprints that can be diffed to find the paragraphs changed between versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph
digest is inserted into three cells, which hold a count, the XOR of their digests and the XOR of
their checksums. Subtracting two tables cancels the shared paragraphs. A pure cell, one left with a
single digest, can be decoded, and removing that digest from its other cells may make them pure too.
If this peeling stalls, both tables are rebuilt at twice the size.

All operations are row-local Spark expressions and take O(n log n) time for n paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column

LINE_BREAK_PATTERN = r"[\r\n]+"
# Number of sections per table. Each digest hashes to one cell in each section.
NUM_SECTIONS = 3
MAX_PEEL_ROUNDS = 32
# Enough to reach Spark's maximum array length.
MAX_WIDTH_DOUBLINGS = 28
SLOT_BITS = 32


def split_paragraphs(text: ColumnOrName, separator: str = LINE_BREAK_PATTERN) -> Column:
    """Split on ``separator`` into distinct, non-blank paragraphs. Null gives an empty array."""
    paragraphs = F.split(F.coalesce(column(text), F.lit("")), separator)
    return F.array_distinct(
        F.filter(
            paragraphs, lambda paragraph: F.btrim(paragraph, F.lit(" \t\r\n")) != ""
        )
    )


def build_sketch(
    text: ColumnOrName, width: int = 8, separator: str = LINE_BREAK_PATTERN
) -> Column:
    """Build a struct of the table's ``cells`` (``width`` per section) and ``digests`` for retries."""
    digests_expr = F.transform(
        split_paragraphs(text, separator), lambda paragraph: F.xxhash64(paragraph)
    )
    return _let(
        digests_expr,
        lambda digests: _named_struct(
            cells=_build_table(digests, F.lit(width)), digests=digests
        ),
    )


def fingerprint(sketch: ColumnOrName) -> Column:
    """Serialize the cells of a ``build_sketch`` result. Equal paragraph sets give equal strings."""

    def format_cell(cell: Column) -> Column:
        hex_fields = [F.hex(cell[name]) for name in ("count", "digest", "check")]
        return F.when(cell["count"] == 0, "").otherwise(F.concat_ws(":", *hex_fields))

    return F.lower(F.array_join(F.transform(column(sketch).cells, format_cell), ","))


def diff_sketches(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Compare two sketches of the same width.

    Returns a struct of the ``removed`` and ``added`` digests, ``likeness`` (the Jaccard similarity
    of the two sets, or 1 if both are empty), and the ``width`` needed to decode the difference.
    """

    def compute_diff(old: Column, new: Column) -> Column:
        old_size = F.size(old.digests)
        new_size = F.size(new.digests)

        def try_decode(diff: Column, doublings: Column) -> Column:
            num_cells = F.size(old.cells) * F.pow(2, doublings)
            width = (num_cells / NUM_SECTIONS).cast("int")
            tables = F.transform(
                F.array(old, new),
                lambda sketch: F.when(doublings == 0, sketch.cells).otherwise(
                    _build_table(sketch.digests, width)
                ),
            )
            # Peeling can't recover more digests than the table has cells.
            should_decode = diff.isNull() & (num_cells >= F.abs(old_size - new_size))
            diff_table = _let(
                tables, lambda pair: F.zip_with(pair[0], pair[1], _subtract_cell)
            )
            return F.when(should_decode, _peel_table(diff_table)).otherwise(diff)

        def with_similarity(diff: Column) -> Column:
            intersection_size = old_size - F.size(diff.removed)
            union_size = old_size + F.size(diff.added)
            return diff.withField(
                "likeness",
                F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
            )

        null_diff = F.lit(None).cast(
            "struct<removed: array<long>, added: array<long>, width: int>"
        )
        attempts = F.sequence(F.lit(0), F.lit(MAX_WIDTH_DOUBLINGS))
        return F.aggregate(attempts, null_diff, try_decode, with_similarity)

    return _let(
        F.array(column(old), column(new)), lambda pair: compute_diff(pair[0], pair[1])
    )


def compare_versions(
    versions: DataFrame,
    old_col: str,
    new_col: str,
    width: int = 8,
    separator: str = LINE_BREAK_PATTERN,
) -> DataFrame:
    """Add ``likeness`` and the paragraphs ``removed`` and ``added`` between the old and new text.

    Null text is treated as empty. Paragraphs are compared as sets, ignoring order and duplicates.
    All rows are preserved, and existing columns with these three names are overwritten.
    """

    def lookup_paragraphs(text_col: str, digests: Column) -> Column:
        entries = F.transform(
            split_paragraphs(text_col, separator),
            lambda paragraph: F.struct(F.xxhash64(paragraph), paragraph),
        )
        return _let(
            F.map_from_entries(entries),
            lambda lookup: F.transform(digests, lambda d: lookup[d]),
        )

    def resolve_digests(diff: Column) -> Column:
        removed = lookup_paragraphs(old_col, diff.removed)
        added = lookup_paragraphs(new_col, diff.added)
        return _named_struct(likeness=diff.likeness, removed=removed, added=added)

    diff = diff_sketches(
        build_sketch(old_col, width, separator), build_sketch(new_col, width, separator)
    )
    return versions.withColumn("likeness", _let(diff, resolve_digests)).withColumns(
        {name: F.col("likeness")[name] for name in ("likeness", "removed", "added")}
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 32)


def _build_entries(digests: Column, count: int) -> Column:
    return F.transform(
        digests,
        lambda d: _named_struct(count=F.lit(count), digest=d, check=_checksum(d)),
    )


def _subtract_cell(cell: Column, other: Column) -> Column:
    return _named_struct(
        count=cell["count"] - other["count"],
        digest=cell.digest.bitwiseXOR(other.digest),
        check=cell.check.bitwiseXOR(other.check),
    )


def _empty_cell() -> Column:
    return _named_struct(
        count=F.lit(0), digest=F.lit(0).cast("long"), check=F.lit(0).cast("long")
    )


def _build_table(digests: Column, width: Column) -> Column:
    return _subtract_entries(
        F.array_repeat(_empty_cell(), width * NUM_SECTIONS), _build_entries(digests, -1)
    )


def _subtract_entries(cells: Column, entries: Column) -> Column:
    """Subtract each of ``entries`` from its three cells.

    A slot packs a cell index into the high bits and a 1-based entry index into the low bits. Slots
    are sorted together with a sentinel (entry index 0) at each cell boundary, so each cell's slots
    end up between two consecutive sentinels.
    """

    def encode_slot(cell: Column, entry_index: Column | int) -> Column:
        return F.shiftleft(cell.cast("long"), SLOT_BITS) + entry_index

    def get_entry_index(slot: Column) -> Column:
        return slot.bitwiseAND(2**SLOT_BITS - 1).cast("int")

    def subtract(cells: Column, entries: Column) -> Column:
        width = (F.size(cells) / NUM_SECTIONS).cast("int")

        def build_section_slots(section: int) -> Column:
            def get_cell_index(entry: Column) -> Column:
                return section * width + F.pmod(
                    F.hash(entry.digest, width + section), width
                )

            return F.transform(
                entries,
                lambda entry, index: encode_slot(get_cell_index(entry), index + 1),
            )

        def update_cells(slots: Column, bounds: Column) -> Column:
            def update_cell(cell: Column, index: Column) -> Column:
                num_entries = bounds[index + 1] - bounds[index] - 1
                updated_cell = F.aggregate(
                    F.slice(slots, bounds[index] + 2, num_entries),
                    cell,
                    lambda cell, slot: _subtract_cell(
                        cell, F.element_at(entries, get_entry_index(slot))
                    ),
                )
                return F.when(num_entries == 0, cell).otherwise(updated_cell)

            return F.transform(cells, update_cell)

        def apply_sorted_slots(slots: Column) -> Column:
            positions = F.sequence(F.lit(0), F.size(slots) - 1)
            bounds = F.filter(
                positions, lambda position: get_entry_index(slots[position]) == 0
            )
            return _let(bounds, lambda bounds: update_cells(slots, bounds))

        sentinels = F.sequence(
            F.lit(0), encode_slot(F.size(cells), 0), F.lit(2**SLOT_BITS)
        )
        return _let(
            F.sort_array(
                F.concat(sentinels, *map(build_section_slots, range(NUM_SECTIONS)))
            ),
            apply_sorted_slots,
        )

    return _let(F.array(cells, entries), lambda pair: subtract(pair[0], pair[1]))


def _peel_table(cells: Column) -> Column:
    """Decode the difference of two tables into (removed, added, width); null if peeling stalls."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (cell.check == _checksum(cell.digest))

    def build_state(cells: Column, removed: Column, added: Column) -> Column:
        def with_pure_cells(cells: Column) -> Column:
            return _named_struct(
                cells=cells, pure=F.filter(cells, is_pure), removed=removed, added=added
            )

        return _let(cells, with_pure_cells)

    def peel(state: Column, _: Column) -> Column:
        def get_pure_digests(count: Column) -> Column:
            return F.array_distinct(
                F.filter(state.pure, lambda cell: cell["count"] == count).digest
            )

        def advance_state(decoded: Column) -> Column:
            remaining_cells = _subtract_entries(
                state.cells,
                F.concat(_build_entries(decoded[0], 1), _build_entries(decoded[1], -1)),
            )
            return build_state(
                remaining_cells,
                F.concat(state.removed, decoded[0]),
                F.concat(state.added, decoded[1]),
            )

        decoded = F.transform(F.lit([1, -1]), get_pure_digests)
        return F.when(F.size(state.pure) == 0, state).otherwise(
            _let(decoded, advance_state)
        )

    def finalize(state: Column) -> Column:
        width = (F.size(state.cells) / NUM_SECTIONS).cast("int")
        is_fully_decoded = F.forall(state.cells, lambda cell: cell == _empty_cell())
        return F.when(
            is_fully_decoded,
            _named_struct(removed=state.removed, added=state.added, width=width),
        )

    empty_digests = F.array().cast("array<long>")
    return F.aggregate(
        F.array_repeat(F.lit(0), MAX_PEEL_ROUNDS),
        build_state(cells, empty_digests, empty_digests),
        peel,
        finalize,
    )
