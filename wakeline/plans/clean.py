"""The flagship clean and the intermediate tables it passes through.

normalised -> keyed (id and t known) -> deduplicated (first report per
(id, t)) -> complete (usable position) -> scanned (outlier fixpoints, final
steps, legs) -> kept (vessel-size filter, global leg numbers).

Shuffles on the default path: one for deduplication (keyed by (id, t), with
map-side combining), one to bring each vessel's complete rows together in
track order and, only if legs are numbered globally, one to attach the numbers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators import dedup, legs
from wakeline.operators.normalise import locate, normalise
from wakeline.operators.outliers import scan_tracks
from wakeline.settings import CleaningSettings
from wakeline.sources.workspace import materialize, new_run_dir

STEP_AND_LEG = ["dt", "dlon", "dlat", "dist_m", "speed", "leg_seq"]

# Order in which cleaning removes a row; each removed row counts at its first step.
REASONS = ["null_id", "null_time", "duplicate", "missing_position", "too_fast", "too_slow", "sparse_vessel"]


@dataclass
class CleanRun:
    """One clean over one normalised table, with every intermediate view.

    ``size_filter`` is ``"vessel"`` (keep vessels with more than ``min_rows``
    rows, the default) or ``"leg"`` (keep legs with at least ``min_rows``
    rows). With ``numbered`` false no global ``leg_num`` is computed. With
    ``checkpoint`` true the scanned rows (with their outlier verdicts) are
    written once to the session's checkpoint folder, so the lookup, the final
    join and the audits read them instead of rerunning the scan. With
    ``audited`` true the deduplicated rows are written as well, with the number
    of raw rows behind each, so that an audit needs no further look at the raw table.
    ``located`` tells that x and y follow from lon and lat by the settings, so shuffles leave them out.
    """

    normalised: DataFrame
    settings: CleaningSettings = CleaningSettings()
    row_id: str = "report_id"
    numbered: bool = True
    size_filter: str = "vessel"
    checkpoint: bool = True
    slow: bool | None = None
    audited: bool = False
    located: bool = False

    @cached_property
    def keyed(self) -> DataFrame:
        return dedup.drop_unkeyed(self.normalised)

    @cached_property
    def counted(self) -> DataFrame:
        """The first row of every (id, t), also where one of them is NULL, and ``n_rows``, how many rows it has."""
        rows = dedup.first_per_key(self.normalised, row_id=self.row_id, copies="n_rows")
        if self.audited and self.checkpoint:
            rows = materialize(rows, new_run_dir(self.normalised.sparkSession, "deduplicated"))
        return rows

    @cached_property
    def deduplicated(self) -> DataFrame:
        if self.audited:
            return dedup.drop_unkeyed(self.counted).drop("n_rows")
        if self.located:
            return locate(dedup.first_per_key(self.keyed.drop("x", "y"), row_id=self.row_id), self.settings)
        return dedup.first_per_key(self.keyed, row_id=self.row_id)

    @cached_property
    def complete(self) -> DataFrame:
        return dedup.drop_missing_positions(self.deduplicated)

    @cached_property
    def scanned(self) -> DataFrame:
        """Complete rows with their outlier verdicts; written once when checkpointing, so the
        survivors, the rejections and the audit read it instead of rerunning the scan."""
        add_xy = (lambda rows: locate(rows, self.settings)) if self.located else None
        s = scan_tracks(self.complete, self.settings, self.row_id, slow=self.slow, locate=add_xy)
        if self.checkpoint:
            s = materialize(s, new_run_dir(self.normalised.sparkSession, "scanned"))
        return s

    @cached_property
    def survivors(self) -> DataFrame:
        return self.scanned.where(F.col("drop_phase").isNull()).drop("drop_phase", "drop_pass")

    @cached_property
    def lookup(self) -> DataFrame:
        """Per leg: leg_num, leg and vessel row counts; one row per leg, written once."""
        look = legs.leg_lookup(self.survivors, self.row_id, numbered=self.numbered)
        if self.checkpoint:
            look = materialize(look, new_run_dir(self.normalised.sparkSession, "legs"))
        return look

    def _passes(self) -> F.Column:
        if self.size_filter == "leg":
            return F.col("n_leg") >= F.lit(self.settings.min_rows)
        return F.col("n_vessel") > F.lit(self.settings.min_rows)

    @cached_property
    def sized(self) -> DataFrame:
        """Survivors that pass the size filter."""
        if self.size_filter == "vessel":
            return self.survivors.where("large").drop("large")
        return self.survivors.drop("large").join(self.lookup.where(self._passes()), ["id", "leg_seq"], "left_semi")

    @cached_property
    def kept(self) -> DataFrame:
        out = self.sized
        if self.numbered:
            out = out.join(self.lookup.select("id", "leg_seq", "leg_num"), ["id", "leg_seq"])
        first = [self.row_id, "id", "t", "lon", "lat", "x", "y"]
        rest = [c for c in self.sized.columns if c not in first + STEP_AND_LEG]
        tail = STEP_AND_LEG + (["leg_num"] if self.numbered else [])
        return out.select(*first, *rest, *tail)

    @cached_property
    def sparse(self) -> DataFrame:
        """Survivors removed by the size filter."""
        look = self.lookup.where(~self._passes()).select("id", "leg_seq")
        return self.survivors.join(look, ["id", "leg_seq"], "left_semi")

    def totals(self) -> DataFrame:
        """``kept_rows``, ``vessels`` and ``legs`` as one row, added up from the legs."""
        return self.lookup.where(self._passes()).agg(
            F.coalesce(F.sum("n_leg"), F.lit(0)).alias("kept_rows"), F.count_distinct("id").alias("vessels"), F.count(F.lit(1)).alias("legs"))

    def rejected(self) -> DataFrame:
        """Every removed input row with the first step that removed it: ``row_id, id, reason``.

        What became of the first row of each (id, t) is known from the clean.
        One more pass over the keys of the raw table finds the rest: repeats, and rows without an id or time.
        """
        rid = self.row_id
        keyed = dedup.drop_unkeyed(self.counted)
        missing = (keyed.where(F.col("x").isNull() | F.col("y").isNull())
                   .select(rid, "id", F.lit("missing_position").alias("reason")))
        outliers = (self.scanned.where(F.col("drop_phase").isNotNull())
                    .select(rid, "id", F.col("drop_phase").alias("reason")))
        sparse = self.sparse.select(rid, "id", F.lit("sparse_vessel").alias("reason"))
        repeated = keyed.where(F.col("n_rows") > 1).select("id", "t", F.col(rid).alias("_first"))
        reason = (F.when(F.col("id").isNull(), "null_id").when(F.col("t").isNull(), "null_time")
                  .when(F.col(rid) != F.col("_first"), "duplicate"))
        rest = (self.normalised.select(rid, "id", "t").join(repeated, ["id", "t"], "left")
                .select(rid, "id", reason.alias("reason")).where(F.col("reason").isNotNull()))
        return rest.unionByName(missing).unionByName(outliers).unionByName(sparse)

    def _counts(self, *by: str) -> DataFrame:
        """Rows per stage (and ``by``) as ``stage, rows``, from tables with a row per (id, t), removed row or leg."""
        keyed = F.col("id").isNotNull() & F.col("t").isNotNull()
        n, one = F.col("n_rows"), F.lit(1)
        parts = [
            (self.counted, {
                "input": n, "null_id": F.when(F.col("id").isNull(), n),
                "null_time": F.when(F.col("id").isNotNull() & F.col("t").isNull(), n), "duplicate": F.when(keyed, n - 1),
                "missing_position": F.when(keyed & (F.col("x").isNull() | F.col("y").isNull()), one)}),
            (self.scanned.where(F.col("drop_phase").isNotNull()), {
                phase: F.when(F.col("drop_phase") == phase, one) for phase in ("too_fast", "too_slow")}),
            (self.lookup, {"sparse_vessel": F.when(~self._passes(), F.col("n_leg")), "kept": F.when(self._passes(), F.col("n_leg"))}),
        ]
        found = None
        for rows, stages in parts:
            sums = F.array(*[F.struct(F.lit(stage).alias("stage"), F.coalesce(F.sum(v), F.lit(0)).alias("rows"))
                             for stage, v in stages.items()])
            part = rows.groupBy(*by).agg(sums.alias("_s")).select(*by, F.inline("_s"))
            found = part if found is None else found.unionByName(part)
        return found

    def audit(self) -> DataFrame:
        """Rows per stage: input, each removal reason (0 allowed) and kept."""
        order = F.array(*map(F.lit, ["input", *REASONS, "kept"]))
        return self._counts().orderBy(F.array_position(order, F.col("stage")))

    def reasons_by_vessel(self) -> DataFrame:
        """Per vessel key: input rows, rows removed for each reason and rows kept (NULL keys left out)."""
        names = {"input": "n_input", "null_time": "n_null_time", "duplicate": "n_duplicate", "missing_position": "n_missing_position",
                 "too_fast": "n_too_fast", "too_slow": "n_too_slow", "sparse_vessel": "n_sparse", "kept": "n_kept"}
        return self._counts("id").where(F.col("id").isNotNull()).groupBy("id").agg(
            *[F.coalesce(F.sum(F.when(F.col("stage") == stage, F.col("rows"))), F.lit(0)).alias(name) for stage, name in names.items()])


def clean_reports(raw: DataFrame, settings: CleaningSettings = CleaningSettings(), **options) -> CleanRun:
    """Normalise a raw report table and prepare its clean (lazy)."""
    return CleanRun(normalise(raw, settings), settings, located=True, **options)


def ruled_columns(raw: DataFrame, settings: CleaningSettings = CleaningSettings(), row_id: str = "report_id") -> DataFrame:
    """Only the columns that cleaning looks at, for jobs that return no others."""
    return raw.select(row_id, settings.id_column, settings.time_column, settings.lon_column, settings.lat_column)
