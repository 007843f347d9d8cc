"""Ordered, all-or-nothing application of submissions as set operations.

Submissions apply one after another in arrival order, each accepted or
rejected whole against the tables as earlier ones left them.  Running them
one by one would make the job as long as the submission log; instead the
decisions are derived for all submissions at once:

* Rules that do not depend on earlier submissions (size, unreadable input,
  parse errors, and references, whose dimension history is known) are
  aggregates per submission.
* For hires, the only rule that depends on earlier submissions is "a new id
  twice in one submission".  Submissions with such an internal repeat are
  few; their decisions are found by fixed-point iteration: guess them,
  derive what each earlier accepted submission stored, re-decide, and stop
  when nothing changes.  A submission's decision depends only on earlier
  ones, so the true decisions are the unique fixed point, and the iteration
  reaches it.
* Generated ids count up from the largest id present at each moment.  The
  table's maximum after an accepted submission is ``max(M, a) + k`` (``a`` its
  largest explicit id, ``k`` its rows without an id); these maps compose in
  closed form, so every submission's starting point comes from one
  distributed prefix scan over the submissions rather than a sequential loop.
* Dimension submissions additionally depend on names held by other ids; the
  same fixed-point iteration decides them, with each stored name valid from
  the write that set it until the next accepted write of its id.

The final table keeps, per id, the last accepted write in (position,
row_no) order, the stored row counting as position 0.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelytics.operators.checks import first_invalid, invalid_fields
from hirelytics.operators.ordinal import with_ordinal
from hirelytics.session import materialize
from hirelytics.specs import DEPARTMENTS, JOBS, MAX_BATCH_ROWS

_log = logging.getLogger(__name__)

SUB_KEYS = ["source", "submission_id"]

# Smallest block of the prefix scan.  Blocks hold about sqrt(n) submissions
# (at least this many), so both a block (one window partition) and the
# per-block summaries (one window, then broadcast) stay near sqrt(n) rows.
SCAN_BLOCK = 4096


def scan_block(submissions: int) -> int:
    return max(SCAN_BLOCK, math.isqrt(max(submissions, 0)) + 1)

ERROR_TYPE = "struct<rule:string,row:int,field:string>"


def no_error() -> Column:
    return F.lit(None).cast(ERROR_TYPE)


def submission_order() -> list[Column]:
    return [F.col("arrival").asc(), F.col("source").asc(), F.col("submission_id").asc()]


def number_submissions(subs: DataFrame) -> DataFrame:
    """Attach ``position`` 1..n in replay order (arrival, source, id)."""
    # Submissions, unlike their rows, fit 32 bits.
    return (with_ordinal(subs, submission_order(), "position")
            .withColumn("position", F.col("position").cast("int")))


def _error(rule: str, row: Column | None = None, field: Column | None = None) -> Column:
    return F.struct(F.lit(rule).alias("rule"),
                    (row if row is not None else F.lit(None)).cast("int").alias("row"),
                    (field if field is not None else F.lit(None)).cast("string").alias("field"))


# -- static hire checks -------------------------------------------------------------------

def reference_errors(typed: DataFrame, dim_first: DataFrame) -> DataFrame:
    """First unknown reference per submission.  ``dim_first`` holds
    (target, id, first_pos): when each dimension id came to exist (0 for
    stored rows); a reference is good when it existed before the row's
    submission."""
    out = None
    for field, dim in (("department_id", DEPARTMENTS), ("job_id", JOBS)):
        ref = (dim_first.where(F.col("target") == dim)
               .select(F.col("id").alias("_ref"), F.col("first_pos").alias("_ref_pos")))
        rows = typed.where(F.col(field).isNotNull()).select(*SUB_KEYS, "position", "row_no",
                                                            F.col(field).alias("_v"))
        bad = (rows.join(ref, rows["_v"] == ref["_ref"], "left")
               .where(F.col("_ref_pos").isNull() | (F.col("_ref_pos") >= F.col("position")))
               .select(*SUB_KEYS, "row_no", F.lit(field).alias("field")))
        out = bad if out is None else out.unionByName(bad)
    first = F.min(F.struct("row_no", "field"))
    return out.groupBy(*SUB_KEYS).agg(first.alias("_f")).select(
        *SUB_KEYS, _error("unknown_reference", F.col("_f.row_no"), F.col("_f.field")).alias("ref_error"))


def earlier_error(one: Column, other: Column) -> Column:
    """The error on the lower row; on the same row, the first one given."""
    return F.when(F.coalesce(other["row"] < one["row"], one.isNull()), other).otherwise(one)


def name_error() -> Column:
    """An invalid name that was found while reading the submission.  On its row it
    comes before other invalid fields, but not before those of earlier rows."""
    return F.when(F.col("pre_error.rule") == "invalid_field", F.col("pre_error"))


def static_hire_outcomes(subs: DataFrame, typed: DataFrame, dim_first: DataFrame,
                         max_rows: int | None = MAX_BATCH_ROWS) -> DataFrame:
    """Per hire submission: its first error among the rules that do not
    depend on earlier submissions, or null.  ``subs`` carries ``pre_error``
    (unreadable, table or columns problems) and ``rows``."""
    invalid = first_invalid(invalid_fields(typed)).select(
        *SUB_KEYS, _error("invalid_field", F.col("error_row"), F.col("error_field")).alias("inv_error"))
    refs = reference_errors(typed, dim_first)
    size_bad = F.col("rows") < 1
    if max_rows is not None:
        size_bad = size_bad | (F.col("rows") > max_rows)
    out = (subs.join(invalid, SUB_KEYS, "left").join(refs, SUB_KEYS, "left")
           .withColumn("static_error", F.coalesce(
               F.when(name_error().isNull(), F.col("pre_error")),
               F.when(size_bad, _error("batch_size")),
               earlier_error(name_error(), F.col("inv_error")), F.col("ref_error")))
           .drop("inv_error", "ref_error"))
    return out


# -- generated ids -------------------------------------------------------------------------

def generated_bases(accepted: DataFrame, m0: int, block: int = SCAN_BLOCK) -> DataFrame:
    """For accepted submissions (position, k, a), ``base``: generated ids are
    base+1..base+k, where base is the largest of m0, every id written before
    and the submission's own explicit ids.

    The table maximum after a submission is f(M) = max(M, a) + k.  Positions
    are cut into blocks of ``block``; within a block the running sum of k
    (``kin``) and the running maximum of ``a - kin`` give the block-local
    composition, and the per-block summaries (one row per block) are
    composed the same way across blocks."""
    a = F.coalesce(F.col("a"), F.lit(-1).cast("bigint"))
    blk = accepted.select("position", "k", "a").withColumn(
        "_blk", ((F.col("position") - 1) / block).cast("bigint"))
    w = Window.partitionBy("_blk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    blk = blk.withColumn("_kin", F.coalesce(F.sum("k").over(w), F.lit(0)).cast("bigint"))
    blk = blk.withColumn("_x", a - F.col("_kin"))
    blk = blk.withColumn("_ain", F.max("_x").over(w))
    summary = blk.groupBy("_blk").agg(F.sum("k").alias("_ksum"), F.max("_x").alias("_xmax"))
    wb = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_kb", F.coalesce(F.sum("_ksum").over(wb), F.lit(0)).cast("bigint"))
    summary = summary.withColumn("_y", F.col("_xmax") - F.col("_kb"))
    summary = summary.withColumn("_ab", F.max("_y").over(wb)).select("_blk", "_kb", "_ab")
    # One summary row per block: about sqrt(n) rows for n submissions.
    joined = blk.join(F.broadcast(summary), "_blk")
    k_before = F.col("_kb") + F.col("_kin")
    m_before = (F.greatest(F.lit(m0).cast("bigint"), F.col("_ab"), F.col("_ain") - F.col("_kb"))
                + k_before)
    return joined.select("position", F.greatest(m_before, a).alias("base"),
                         k_before.alias("k_before"))


# -- hire decisions -------------------------------------------------------------------------

@dataclass
class HireReplay:
    outcomes: DataFrame   # per submission: keys, position, rows, accepted, error
    writes: DataFrame     # accepted writes: id, position, row_no, generated, values
    final: DataFrame      # resulting hired_employees


def _submission_stats(typed: DataFrame, ok: DataFrame) -> DataFrame:
    """Per statically good submission, its rows without an id (k) and largest explicit
    id (a).  Neither depends on which submissions are accepted."""
    return typed.join(ok, "position", "left_semi").groupBy("position").agg(
        F.count_if(F.col("id_blank")).cast("bigint").alias("k"), F.max("id").alias("a"))


def _bases_of(stats: DataFrame, accepted: DataFrame, m0: int, block: int) -> DataFrame:
    """``generated_bases`` of the accepted positions, with ``k``."""
    own = stats.join(accepted, "position", "left_semi")
    return generated_bases(own, m0, block).join(own.select("position", "k"), "position")


def _written_rows(acc_rows: DataFrame, bases: DataFrame) -> DataFrame:
    """Rows written by accepted submissions, generated ids included.

    Rows without an id are numbered 1..n over all accepted submissions in
    (position, row_no) order by the distributed ordinal; subtracting the
    blank rows of earlier submissions gives each row's rank inside its own
    submission, so no submission is gathered into one window partition."""
    explicit = acc_rows.where(~F.col("id_blank")).withColumn("generated", F.lit(False))
    numbered = with_ordinal(acc_rows.where(F.col("id_blank")),
                            [F.col("position").asc(), F.col("row_no").asc()], "_g")
    blank = (numbered.join(bases.select("position", "base", "k_before"), "position")
             .withColumn("id", F.col("base") + F.col("_g") - F.col("k_before"))
             .drop("base", "k_before", "_g").withColumn("generated", F.lit(True)))
    return explicit.unionByName(blank)


def _first_stored(sent: DataFrame, bases: DataFrame, ids: DataFrame) -> DataFrame:
    """For the given ids, the first position at which an accepted submission
    wrote them, explicitly (``sent``: position and id) or as a generated id."""
    explicit = sent.groupBy("id").agg(F.min("position").alias("first_pos"))
    # A generated range holds k ids; binning ids by MAX_BATCH_ROWS puts each
    # range in at most a few bins (k is at most that when sizes are
    # enforced), so the range lookup is an equi-join on the bin.
    width = MAX_BATCH_ROWS
    bins = bases.where(F.col("k") > 0).withColumn("_bin", F.explode(F.sequence(
        F.floor((F.col("base") + 1) / width), F.floor((F.col("base") + F.col("k")) / width))))
    probe = ids.withColumn("_bin", F.floor(F.col("id") / width))
    generated = (probe.join(bins, "_bin")
                 .where((F.col("id") > F.col("base")) & (F.col("id") <= F.col("base") + F.col("k")))
                 .groupBy("id").agg(F.min("position").alias("first_pos")))
    return (explicit.unionByName(generated).groupBy("id")
            .agg(F.min("first_pos").alias("first_pos")))


def replay_hires(subs: DataFrame, typed: DataFrame, hires: DataFrame, dim_first: DataFrame,
                 max_rows: int | None = MAX_BATCH_ROWS) -> HireReplay:
    """Decide and apply hire submissions in order.

    ``subs``: one row per hire submission with SUB_KEYS, ``position``,
    ``rows`` and ``pre_error``.  ``typed``: typed rows (type_hire_rows) of
    those submissions.  ``dim_first``: (target, id, first_pos) of dimension
    ids.  Returns the outcomes, the accepted writes and the final table."""
    # One row per submission: Spark broadcasts it only while its measured
    # size allows and shuffles both sides beyond that.
    typed = typed.join(subs.select(*SUB_KEYS, "position"), SUB_KEYS)
    static = materialize(static_hire_outcomes(subs, typed, dim_first, max_rows))
    m0_row = hires.agg(F.max("id").alias("m")).first()
    m0 = max(0, int(m0_row["m"] or 0))
    block = scan_block(int(static.agg(F.max("position")).first()[0] or 0))

    ok = static.where(F.col("static_error").isNull()).select("position")
    repeats = (typed.join(ok, "position", "left_semi").where(F.col("id").isNotNull())
               .groupBy("position", "id").agg(F.min("row_no").alias("row_no"),
                                              F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= 2).drop("_n")
               .join(hires.select("id"), "id", "left_anti"))
    repeats = materialize(repeats)
    doubtful = repeats.select("position").distinct()
    repeat_ids = repeats.select("id").distinct()

    sure = ok.join(doubtful, "position", "left_anti")
    # Start with every doubtful submission rejected; an empty set built from
    # a plan (not from driver data) keeps Python workers out of the job.
    guess = ok.where(F.lit(False))
    has_repeats = not repeats.isEmpty()
    # The rounds below read these small tables, not the submitted rows again.
    stats = materialize(_submission_stats(typed, ok))
    if has_repeats:
        sent = materialize(typed.join(repeat_ids, "id", "left_semi").join(ok, "position", "left_semi")
                           .select("position", "id").distinct())
    else:
        # Nothing depends on earlier submissions: every statically good
        # submission is accepted and one pass gives the generated ids.
        acc_pos = sure
        bases = materialize(_bases_of(stats, acc_pos, m0, block))
        verdict = repeats.select("position", F.lit(True).alias("_ok"),
                                 F.lit(None).cast("int").alias("_dup_row"))
    rounds = 0
    while has_repeats:
        rounds += 1
        acc_pos = sure.unionByName(guess)
        bases = materialize(_bases_of(stats, acc_pos, m0, block))
        first = _first_stored(sent.join(acc_pos, "position", "left_semi"), bases, repeat_ids)
        judged = (repeats.join(first, "id", "left")
                  .withColumn("_stored", F.col("first_pos").isNotNull()
                              & (F.col("first_pos") < F.col("position"))))
        verdict = judged.groupBy("position").agg(
            F.bool_and("_stored").alias("_ok"),
            F.min(F.when(~F.col("_stored"), F.col("row_no"))).alias("_dup_row"))
        verdict = materialize(verdict)
        new_guess = verdict.where(F.col("_ok")).select("position")
        changed = (new_guess.join(guess, "position", "left_anti")
                   .unionByName(guess.join(new_guess, "position", "left_anti"))
                   .limit(1).count())
        guess = new_guess
        _log.info("hire replay round %d: %d decisions changed", rounds, changed)
        if changed == 0:
            break

    # The last round's accepted set equals the decided one, so its bases and
    # rows are the final ones.
    dup_err = verdict.where(~F.col("_ok")).select(
        "position", _error("duplicate_key", F.col("_dup_row"), F.lit("id")).alias("_dup"))
    outcomes = (static.join(dup_err, "position", "left")
                .withColumn("error", F.coalesce("static_error", "_dup"))
                .withColumn("accepted", F.col("error").isNull())
                .drop("static_error", "_dup", "pre_error"))
    acc_rows = typed.join(acc_pos, "position", "left_semi")
    # The writes are read for the final table and again by whoever looks at changes.
    writes = materialize(_written_rows(acc_rows, bases).select(
        *SUB_KEYS, "position", "row_no", "id", "generated", *HIRE_VALUES))
    final = apply_writes(hires, writes)
    return HireReplay(outcomes=outcomes, writes=writes, final=final)


HIRE_VALUES = ["name", "hire_datetime", "department_id", "job_id"]


def apply_writes(hires: DataFrame, writes: DataFrame) -> DataFrame:
    """The stored hires with each written id replaced by its last write in
    (position, row_no) order.  Only the writes are aggregated; the stored
    table meets the written ids in one anti-join."""
    last = F.max_by(F.struct(*HIRE_VALUES), F.struct("position", "row_no"))
    latest = (writes.groupBy("id").agg(last.alias("_v"))
              .select("id", *[F.col(f"_v.{c}").alias(c) for c in HIRE_VALUES]))
    kept = hires.join(latest.select("id"), "id", "left_anti")
    return kept.unionByName(latest.select("id", *HIRE_VALUES))


def change_counts(outcomes: DataFrame, writes: DataFrame, hires: DataFrame) -> DataFrame:
    """Per accepted submission: ids updated (stored before it), inserted
    (new), rows given generated ids, and rows submitted."""
    first = writes.groupBy("id").agg(F.min("position").alias("_first"))
    stored = hires.select("id").distinct().withColumn("_orig", F.lit(True))
    explicit = (writes.where(~F.col("generated")).select("position", "id").distinct()
                .join(first, "id").join(stored, "id", "left")
                .withColumn("_before", F.col("_orig").isNotNull()
                            | (F.col("_first") < F.col("position"))))
    per = explicit.groupBy("position").agg(
        F.count_if(F.col("_before")).alias("updated"),
        F.count_if(~F.col("_before")).alias("inserted"))
    gen = (writes.where(F.col("generated")).groupBy("position")
           .agg(F.count(F.lit(1)).alias("generated")))
    acc = outcomes.where(F.col("accepted"))
    return (acc.join(per, "position", "left").join(gen, "position", "left")
            .select(*SUB_KEYS, "position",
                    F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                    F.coalesce("generated", F.lit(0)).cast("bigint").alias("generated"),
                    F.col("rows").cast("bigint").alias("submitted")))


# -- dimension decisions ---------------------------------------------------------------------

@dataclass
class DimensionReplay:
    outcomes: DataFrame   # per dimension submission: keys, position, accepted, error
    final: DataFrame      # (target, id, name) of the final dimensions
    first: DataFrame      # (target, id, first_pos): when each id came to exist
    writes: DataFrame     # accepted writes: keys, position, target, id, row_no, name


def _dim_last_rows(staged: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("row_no", "name"), "row_no")
    return (staged.groupBy(*SUB_KEYS, "position", "target", "id").agg(last.alias("_l"))
            .select(*SUB_KEYS, "position", "target", "id",
                    F.col("_l.row_no").alias("row_no"), F.col("_l.name").alias("name")))


def replay_dimensions(subs: DataFrame, staged: DataFrame, current: DataFrame,
                      max_rows: int | None = MAX_BATCH_ROWS) -> DimensionReplay:
    """Decide and apply department and job submissions in order.

    ``subs``: SUB_KEYS, ``position``, ``target``, ``rows``, ``pre_error``.
    ``staged``: rows with SUB_KEYS, row_no, txt_id, id (null when invalid;
    blank is 0), name.  ``current``: stored (target, id, name)."""
    spark = subs.sparkSession
    staged = materialize(staged.join(subs.select(*SUB_KEYS, "position"), SUB_KEYS))
    bad_id = (staged.where(F.col("id").isNull()).groupBy(*SUB_KEYS)
              .agg(F.min("row_no").alias("_row"))
              .select(*SUB_KEYS, _error("invalid_field", F.col("_row"), F.lit("id")).alias("_inv")))
    size_bad = F.col("rows") < 1
    if max_rows is not None:
        size_bad = size_bad | (F.col("rows") > max_rows)
    static = materialize(
        subs.join(bad_id, SUB_KEYS, "left")
        .withColumn("static_error", F.coalesce(F.when(name_error().isNull(), F.col("pre_error")),
                                               F.when(size_bad, _error("batch_size")),
                                               earlier_error(name_error(), F.col("_inv"))))
        .drop("_inv"))
    ok = static.where(F.col("static_error").isNull()).select("position")
    rows = staged.join(ok, "position", "left_semi")
    finals = materialize(_dim_last_rows(rows))
    counts = (rows.groupBy("position", "target", "id")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("row_no").alias("_row")))
    repeated = counts.where(F.col("_n") >= 2).drop("_n")
    stored = current.select("target", "id", "name", F.lit(0).alias("position"),
                          F.lit(0).alias("row_no"))

    ok_targets = static.where(F.col("static_error").isNull()).select("position", "target")
    stored_clash_names = (current.groupBy("target", "name")
                          .agg(F.countDistinct("id").alias("_n")).where(F.col("_n") >= 2)
                          .select("target", "name"))
    stored_clashes = (current.join(stored_clash_names, ["target", "name"])
                      .select("target", F.col("id").alias("_sid"), "name"))
    stored_clash = not stored_clash_names.isEmpty()
    guess = ok
    while True:
        acc_finals = finals.join(guess, "position", "left_semi")
        writes = stored.unionByName(acc_finals.select("target", "id", "name", "position", "row_no"))
        first = writes.groupBy("target", "id").agg(F.min("position").alias("first_pos"))
        # How long each id kept a name.  Writing the same name again begins no new
        # span, so lists that are sent again and again add none.
        by_id = Window.partitionBy("target", "id").orderBy("position")
        spans = (writes.withColumn("_old", F.lag("name").over(by_id))
                 .where(~F.col("name").eqNullSafe(F.col("_old")) | (F.col("position") == 0))
                 .withColumn("_next", F.lead("position").over(by_id)).drop("_old"))
        # New ids repeated inside a submission.
        dup = (repeated.join(first, ["target", "id"], "left")
               .where(F.col("first_pos").isNull() | (F.col("first_pos") >= F.col("position")))
               .groupBy("position").agg(F.min("_row").alias("_dup_row")))
        # Names two ids would share after merging: the submission's own final
        # rows plus stored names still valid just before it, minus ids it rewrites.
        # Accepted submissions leave each name to one id, so in one sorted pass over a
        # name's spans and the submissions that send it, the last id that took the name
        # is the only one that can still have it.  Ids that share a stored name lose it by
        # the first accepted submission, all but the one that keeps it longest; until then
        # they are looked at below.
        mine = finals.select("position", "target", "id", "name")
        taken = spans.select("target", "name", "position", F.lit(1).alias("_kind"),
                             F.struct("id", F.col("_next").alias("until")).alias("_span"))
        sent = mine.select("target", "name", "position").distinct().select(
            "*", F.lit(0).alias("_kind"), F.lit(None).cast(taken.schema["_span"].dataType).alias("_span"))
        earlier = (Window.partitionBy("target", "name")
                   .orderBy("position", "_kind", F.col("_span.until").asc_nulls_last(), "_span.id")
                   .rowsBetween(Window.unboundedPreceding, -1))
        before = (taken.unionByName(sent)
                  .withColumn("_held", F.last("_span", ignorenulls=True).over(earlier))
                  .where((F.col("_kind") == 0) & F.col("_held").isNotNull()
                         & (F.col("_held.until").isNull() | (F.col("_held.until") >= F.col("position"))))
                  .select("position", "target", F.col("_held.id").alias("id"), "name")
                  .join(mine.select("position", "target", "id"), ["position", "target", "id"],
                        "left_anti"))
        holders = mine.unionByName(before)
        clash = (holders.groupBy("position", "target", "name")
                 .agg(F.countDistinct("id").alias("_ids")).where(F.col("_ids") >= 2)
                 .select("position", "name"))
        if stored_clash:
            # A clash already in the stored table persists until some
            # submission of that dimension is accepted (an accepted one leaves
            # no clash), so until then each submission must resolve it itself.
            first_acc = (guess.join(ok_targets, "position")
                         .groupBy("target").agg(F.min("position").alias("_first_acc")))
            exposed = (ok_targets.join(first_acc, "target", "left")
                       .where(F.col("_first_acc").isNull()
                              | (F.col("position") <= F.col("_first_acc")))
                       .select("position", "target"))
            old_holders = (exposed.join(stored_clashes, "target")
                           .join(mine.select("position", "target", F.col("id").alias("_sid")),
                                 ["position", "target", "_sid"], "left_anti")
                           .select("position", "target", F.col("_sid").alias("id"), "name"))
            kept_clash = (old_holders.unionByName(mine.join(stored_clash_names, ["target", "name"]))
                          .groupBy("position", "target", "name")
                          .agg(F.countDistinct("id").alias("_ids")).where(F.col("_ids") >= 2)
                          .select("position", "name"))
            clash = clash.unionByName(kept_clash)
        clash = clash.groupBy("position").agg(F.min("name").alias("_clash_name"))
        verdict = (ok.join(dup, "position", "left").join(clash, "position", "left"))
        verdict = materialize(verdict)
        new_guess = verdict.where(F.col("_dup_row").isNull() & F.col("_clash_name").isNull()).select("position")
        changed = (new_guess.join(guess, "position", "left_anti")
                   .unionByName(guess.join(new_guess, "position", "left_anti"))
                   .limit(1).count())
        guess = new_guess
        if changed == 0:
            break

    errs = verdict.select(
        "position",
        F.when(F.col("_dup_row").isNotNull(),
               _error("duplicate_key", F.col("_dup_row"), F.lit("id")))
        .when(F.col("_clash_name").isNotNull(), _error("duplicate_name")).alias("_state_err"))
    outcomes = (static.join(errs, "position", "left")
                .withColumn("error", F.coalesce("static_error", "_state_err"))
                .withColumn("accepted", F.col("error").isNull())
                .drop("static_error", "_state_err", "pre_error"))
    acc_finals = finals.join(guess, "position", "left_semi")
    writes = stored.unionByName(acc_finals.select("target", "id", "name", "position", "row_no"))
    last = F.max_by("name", F.struct("position", "row_no"))
    final = writes.groupBy("target", "id").agg(last.alias("name"))
    first = writes.groupBy("target", "id").agg(F.min("position").alias("first_pos"))
    return DimensionReplay(outcomes=outcomes, final=final, first=first, writes=acc_finals)


def static_dimension_history(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """(target, id, first_pos) when the dimensions do not change: every
    stored id exists from the start."""
    return (departments.select(F.lit(DEPARTMENTS).alias("target"), "id")
            .unionByName(jobs.select(F.lit(JOBS).alias("target"), "id"))
            .distinct().withColumn("first_pos", F.lit(0)))
