"""Texts for learning to fill in a missing middle: the middle moves to the end, behind marks.

A text is cut into units, words with the white space before them. Two cuts drawn
from the document's id part it into prefix, middle and suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
#: A unit ends where white space follows a word. This byte never occurs in UTF-8, so it can mark the place.
UNIT_END, CUT = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])", b"\xff"
#: Texts are cut in slices of about this many bytes, to bound what a task holds.
SLICE = 8 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE`` bytes in one column each; a longer text is a part of its own."""
    start = held = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()):
        if held and held + size > SLICE:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def modulo(x: pa.Array, y: pa.Array) -> pa.Array:
    return pc.subtract(x, pc.multiply(pc.divide(x, y), y))


def pieces(text: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix.

    ``first`` and ``second`` are whole numbers; modulo the number of units plus
    one they say after how many units to cut.
    """
    units = pc.split_pattern(pc.replace_substring_regex(text, UNIT_END, rb"\1" + CUT + rb"\2"), CUT)
    count = pc.if_else(pc.equal(pc.binary_length(text), 0), 0, pc.list_value_length(units)).cast(pa.int64())
    cuts = [modulo(x, pc.add(count, 1)) for x in (first, second)]
    low, high = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begin = pc.subtract(units.offsets[:-1], units.offsets[0]).cast(pa.int64())
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), begin.take(parent))
    after_low = pc.greater_equal(ordinal, low.take(parent))
    after_high = pc.greater_equal(ordinal, high.take(parent))
    parts = []
    for role in (pc.invert(after_low), pc.and_not(after_low, after_high), after_high):
        ends = pc.cumulative_sum(role.cast(pa.int64()))
        # Units of the role up to the end of each text are where the next list begins.
        bounds = pc.add(begin, pc.list_value_length(units).cast(pa.int64()))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.take(pc.subtract(bounds, 1)).cast(pa.int32())])
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(role)), b""))
    return count, parts


def fill_in_middle(docs: DataFrame, seed: int = 42, moved: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange about ``moved`` percent of the texts; the others stay plain.

    Adds to each row, replacing columns of the same names:

    * ``n_units``: units of the text;
    * ``form``: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix,
      prefix, middle; ``suffix_first`` percent of the rearranged ones);
    * ``output``: the text in that form;
    * ``prefix_chars`` and ``middle_chars``: their lengths, null if plain.

    All draws come from the SHA-256 of ``seed`` and ``doc_id``, so reruns agree
    and rows of one id are cut alike; a null id counts as an empty one. Null
    texts count as empty. Empty texts and texts that already hold a mark stay
    plain, so every text can be restored exactly.
    """
    added = ("n_units", "form", "output", "prefix_chars", "middle_chars")
    rest = [c for c in docs.columns if c not in added]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(ANY_MARK) | (draw[2] % 100 >= moved)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    schema = docs.select(*rest).withColumns({
        "n_units": F.lit(0).cast("long"), "form": F.lit(""), "output": F.lit(""),
        "prefix_chars": F.lit(None).cast("long"), "middle_chars": F.lit(None).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "__text")):
            own, form = batch["__text"].cast(pa.binary()), batch["__form"]
            count, (prefix, middle, suffix) = pieces(own, batch["__first"], batch["__second"])
            join = lambda *parts: pc.binary_join_element_wise(*parts, b"")
            moved_text = pc.if_else(
                pc.equal(form, "spm"),
                join(SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle),
                join(PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle))
            stays = pc.equal(form, "plain")
            chars = [pc.if_else(stays, None, pc.utf8_length(p.cast(pa.string())).cast(pa.int64())) for p in (prefix, middle)]
            output = pc.if_else(stays, own, moved_text).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), count, form, output, *chars], [*rest, *added])

    drawn = docs.select(*rest, text.alias("__text"), form.alias("__form"), draw[0].alias("__first"), draw[1].alias("__second"))
    return drawn.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made an output of the given form."""
    part = F.split(output, ANY_MARK)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
