"""Set-based RFQ enrichment.

``decorate(rfqs, trades)`` adds every metric to every RFQ in one lazy plan,
for a batch of any size or a streaming micro-batch.

Each metric is a sum or count over a scope key and a date window, i.e. the
difference of two running totals along the trade date:

1. every trade is emitted once per scope whose keys it carries (instrument;
   entity; entity and instrument; trader and instrument) and one
   ``groupBy(scope, keys, date)`` rolls the archive up; for scopes of several
   keys, only the trades whose keys some RFQ has are kept;
2. RFQs are reduced to their distinct (entity, trader, instrument, asOf)
   combinations, and each distinct (scope, keys, asOf) becomes marker rows,
   one per window boundary: the last date counted, and the day before the
   first (capped at the last, so an override after asOf gives 0);
3. markers and rollup are unioned and a running ``sum`` over
   ``Window.partitionBy(scope, keys).orderBy(date)`` gives the total up to
   each marker; the range frame includes trades dated on the marker's day;
4. markers are pivoted to one row per (scope, keys, asOf) and each metric
   subtracts its lower total from its upper one;
5. each combination picks up its scope rows and is folded back to one row,
   which a final null-safe join gives to every RFQ.

A window partition holds at most one rollup row per trade date plus a few
markers per as-of date, whatever the number of trades or RFQs on a hot key.
The RFQs themselves are shuffled once, for the final join. Defaults are
applied after that join, so RFQs with null or unknown keys get them too.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesight.operators.metrics import (
    COMPAT_METRICS,
    DEFAULT_METRICS,
    Metric,
    Scope,
    WindowMetric,
    with_overrides,
)
from quotesight.operators.rollup import BUILTIN_ACCUMULATORS
from quotesight.operators.window_stats import attach_window_metrics

COMBO_KEYS = ("entityId", "traderId", "isin", "asOf")


def resolve_metrics(
    compat: bool = False,
    metrics: Iterable[Metric] | None = None,
    extra: Iterable[Metric] = (),
    since: Mapping[str, str] | None = None,
) -> tuple[Metric, ...]:
    """The metric list of one enrichment; names must be unique."""
    base = tuple(metrics) if metrics is not None else (COMPAT_METRICS if compat else DEFAULT_METRICS)
    chosen = with_overrides(base + tuple(extra), since)
    names = [m.name for m in chosen]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"metric names must be unique: {dupes}")
    return chosen


def accumulators_for(metrics: Iterable[Metric]) -> dict:
    accs: dict = {}
    for m in metrics:
        for a in m.sums:
            if a in m.accumulators:
                accs[a] = m.accumulators[a]
            elif a in BUILTIN_ACCUMULATORS:
                accs[a] = BUILTIN_ACCUMULATORS[a]
            else:
                raise KeyError(f"metric {m.name} reads unknown accumulator {a}")
    return accs


def _upper_role(m: Metric) -> str:
    return f"upper:{m.end.name}"


def _lower_role(m: Metric) -> str | None:
    return None if m.start is None else f"lower:{m.start.name}:{m.end.name}"


def _markers(metrics: Iterable[Metric]) -> dict:
    """Marker role -> date as a function of asOf."""
    out: dict = {}
    for m in metrics:
        out.setdefault(_upper_role(m), m.end.date)
        role = _lower_role(m)
        if role is not None:
            start, end = m.start, m.end
            out.setdefault(role, lambda d, s=start, e=end: F.least(F.date_sub(s.date(d), 1), e.date(d)))
    return out


def total_type(dtype: T.DataType) -> str:
    """Type running totals are subtracted in: decimals one digit short of the
    longest, which keeps the difference exact, integral counts and sums as long, anything else
    (a custom double sum) as double."""
    if isinstance(dtype, T.DecimalType):
        return f"decimal(37,{dtype.scale})"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "long"
    return "double"


# Scope keys are carried in three internal columns. A scope fills the
# dimensions it does not use with a constant (0 or ''); the scope name is part
# of every key, so the constant never meets a real id, and plain equality
# joins work on the keys.
KEY_DIMENSIONS = (
    ("EntityId", "entityId", "_entity", "long", 0),
    ("TraderId", "traderId", "_trader", "long", 0),
    ("SecurityID", "isin", "_isin", "string", ""),
)
# The instrument comes first, since sorts compare the first column most cheaply and
# it tells most rows apart.
SCOPE_COLUMNS = ("_isin", "_entity", "_trader", "_scope")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _scope_key(scope: Scope, source: str) -> Column:
    """A struct (scope, entity, trader, isin) of one row for ``scope``, or null
    when one of the scope's keys is null. ``source`` is 'trade' or 'rfq'.

    Written as one SQL expression: the same expression built call by call
    through the Column API costs dozens of driver round trips per scope.
    """
    unknown = set(scope.trade_keys) - {d[0] for d in KEY_DIMENSIONS}
    if unknown:
        raise ValueError(f"scope {scope.name} uses unsupported keys {sorted(unknown)}")
    fields = [f"'_scope', '{scope.name}'"]
    present = []
    for trade_col, rfq_col, internal, dtype, unused in KEY_DIMENSIONS:
        if trade_col in scope.trade_keys:
            col = _quoted(trade_col if source == "trade" else rfq_col)
            present.append(f"{col} IS NOT NULL")
            fields.append(f"'{internal}', CAST({col} AS {dtype})")
        else:
            fields.append(f"'{internal}', CAST({unused!r} AS {dtype})")
    return F.expr(f"CASE WHEN {' AND '.join(present)} THEN named_struct({', '.join(fields)}) END")


def scoped_rows(df: DataFrame, scopes: list[Scope], source: str, *carry) -> DataFrame:
    """One row per input row and scope whose keys are all present."""
    exploded = F.explode(F.array(*[_scope_key(s, source) for s in scopes])).alias("_k")
    return df.select(*carry, exploded).where(F.col("_k").isNotNull()).select(*carry, *[f"_k.{c}" for c in SCOPE_COLUMNS])


def asked_rollup(
    trades: DataFrame,
    scopes: list[Scope],
    accumulators: dict,
    needs: Mapping[str, set],
    combos: DataFrame | None = None,
) -> DataFrame:
    """Daily totals of every scope, for keys that some RFQ may ask about, or for
    all keys if no ``combos`` are given.

    Few trades share two keys and a date, so a scope of several keys gains little
    from adding them up first, while each task would hold nearly all it reads. Its
    trades are dealt out instead, and those of a key that no RFQ has are dropped
    before they are summed.
    """
    parts = []
    for several in (False, True):
        some = [s for s in scopes if (len(s.trade_keys) > 1) == several]
        if some:
            read = {name: acc for name, acc in accumulators.items() if any(name in needs[s.name] for s in some)}
            keys = scoped_rows(combos, some, "rfq").distinct() if several and combos is not None else None
            part = scoped_rollup(trades, some, read, needs, keys, dealt=several and combos is None)
            parts.append(part if several or combos is None else part.repartition(*SCOPE_COLUMNS))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def scoped_rollup(
    trades: DataFrame,
    scopes: list[Scope],
    accumulators: dict,
    needs: Mapping[str, set] | None = None,
    only: DataFrame | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Daily totals of every scope in one aggregation.

    Each trade's accumulator values are computed once, the trade is then
    emitted once per scope whose keys it has, and one
    ``groupBy(scope, keys, date)`` with map-side partial aggregation sums
    them, so the archive is scanned once whatever the number of scopes.
    ``needs`` maps a scope name to the accumulators its metrics read; the
    others are left empty for that scope instead of being summed. ``only``
    holds the scope keys to keep, if not all are wanted. ``dealt`` deals the
    trades out by key and date before any are summed.
    """
    keys = [d[0] for d in KEY_DIMENSIONS if any(d[0] in sc.trade_keys for sc in scopes)]
    values = [acc.expr().alias(f"_v_{name}") for name, acc in accumulators.items()]
    computed = trades.where(F.col("TradeDate").isNotNull()).select(*keys, "TradeDate", *values)
    rows = scoped_rows(computed, scopes, "trade", "TradeDate", *[f"_v_{name}" for name in accumulators])
    if only is not None:
        rows = rows.join(only, list(SCOPE_COLUMNS), "left_semi")
    if dealt:
        rows = rows.repartition(*SCOPE_COLUMNS, "TradeDate")

    def value(name: str) -> Column:
        col = F.col(f"_v_{name}")
        if needs is None:
            return col
        users = [sc.name for sc in scopes if name in needs.get(sc.name, set())]
        if len(users) == len(scopes):
            return col
        listed = ", ".join(f"'{u}'" for u in users) or "NULL"
        return F.expr(f"CASE WHEN _scope IN ({listed}) THEN {_quoted('_v_' + name)} END")

    return rows.groupBy(*SCOPE_COLUMNS, "TradeDate").agg(
        *[acc.combine(value(name)).alias(name) for name, acc in accumulators.items()]
    )


def scoped_metrics(rollup: DataFrame, combos: DataFrame, metrics: tuple[Metric, ...]) -> DataFrame:
    """Metric values per (scope, keys, asOf) for the scope keys of ``combos``.

    Marker rows for every distinct (scope, keys, asOf) are unioned with the
    scoped rollup and one running ``sum`` per accumulator over
    ``Window.partitionBy(scope, keys).orderBy(date)`` gives the totals at the
    window boundaries; a metric is its upper total minus its lower total.
    """
    scopes = list(dict.fromkeys(m.scope for m in metrics))
    accs = sorted({a for m in metrics for a in m.sums})
    by_scope = {s.name: [m for m in metrics if m.scope == s] for s in scopes}

    # A null asOf yields null marker dates that match nothing, so no filter is
    # needed here; leaving it out lets both readers of ``combos`` share one
    # exchange.
    # Dealt out by key like the rollup, the markers are made where they are used.
    pairs = scoped_rows(combos, scopes, "rfq", "asOf").repartition(*SCOPE_COLUMNS).distinct()
    marker_sets = None
    numbers = {role: i for i, role in enumerate(_markers(metrics))}
    for s in scopes:
        markers = _markers(by_scope[s.name])
        arr = F.array(*[F.struct(F.lit(numbers[role]).alias("role"), fn(F.col("asOf")).alias("TradeDate")) for role, fn in markers.items()])
        marker_sets = (F.when(F.col("_scope") == s.name, arr) if marker_sets is None else marker_sets.when(F.col("_scope") == s.name, arr))
    marker_rows = pairs.select(*SCOPE_COLUMNS, "asOf", F.explode(marker_sets).alias("_m")).select(
        *SCOPE_COLUMNS, "asOf", "_m.role", "_m.TradeDate"
    )
    unioned = rollup.select(*SCOPE_COLUMNS, "TradeDate", *accs).unionByName(marker_rows, allowMissingColumns=True)

    w = Window.partitionBy(*SCOPE_COLUMNS).orderBy("TradeDate").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = unioned.select(*SCOPE_COLUMNS, "asOf", "role", *[F.sum(a).over(w).alias(a) for a in accs]).where(
        F.col("role").isNotNull()
    )
    needed = sorted({(role, a) for m in metrics for role in (_upper_role(m), _lower_role(m)) if role for a in m.sums})
    pivot = running.groupBy(*SCOPE_COLUMNS, "asOf").agg(
        *[F.expr(f"max(CASE WHEN role = {numbers[role]} THEN {_quoted(a)} END)").alias(f"{role}#{a}") for role, a in needed]
    )

    acc_types = {f.name: total_type(f.dataType) for f in rollup.schema.fields if f.name in accs}
    totals: dict = {}

    def total(m: Metric, a: str) -> Column:
        key = (_upper_role(m), _lower_role(m), a)
        if key not in totals:
            t = acc_types[a]
            upper = f"coalesce(CAST({_quoted(_upper_role(m) + '#' + a)} AS {t}), CAST(0 AS {t}))"
            lower_role = _lower_role(m)
            if lower_role is None:
                totals[key] = F.expr(upper)
            else:
                lower = f"coalesce(CAST({_quoted(lower_role + '#' + a)} AS {t}), CAST(0 AS {t}))"
                totals[key] = F.expr(f"{upper} - {lower}")
        return totals[key]

    in_scope = {sc.name: F.expr(f"_scope = '{sc.name}'") for sc in scopes}
    values = [
        F.when(in_scope[m.scope.name], m.value({a: total(m, a) for a in m.sums})).cast(m.dtype).alias(m.name)
        for m in metrics
    ]
    return pivot.select(*SCOPE_COLUMNS, "asOf", *values)


@dataclass
class DailyArchive:
    """A trade archive reduced to its daily rollup for a set of metrics.

    A stored rollup is dealt to ``buckets`` by key, each a partition of the
    table, so that a small batch of RFQs reads only the buckets of its own keys.
    """

    daily: DataFrame
    metrics: tuple[Metric, ...]
    buckets: int = 0

    def asked_by(self, rfqs: DataFrame) -> DailyArchive:
        """The part of a stored rollup that these RFQs need."""
        if not self.buckets:
            return self
        scopes = list(dict.fromkeys(m.scope for m in self.metrics))
        keys = scoped_rows(rfqs.select(*COMBO_KEYS).distinct(), scopes, "rfq").distinct()
        asked = [row[0] for row in keys.select(key_bucket(self.buckets)).distinct().collect()]
        part = self.daily.where(F.col(BUCKET).isin(asked)) if asked else self.daily.limit(0)
        return DailyArchive(part.join(keys, list(SCOPE_COLUMNS), "left_semi"), self.metrics)


BUCKET = "_bucket"


def key_bucket(buckets: int) -> Column:
    """The bucket of a stored rollup that holds a scope key."""
    return F.pmod(F.xxhash64(*SCOPE_COLUMNS), F.lit(buckets)).cast("int").alias(BUCKET)


def store_archive(archive: DailyArchive, path: str, buckets: int) -> DailyArchive:
    """Write a rollup as a table partitioned by bucket and read it back."""
    dealt = archive.daily.withColumn(BUCKET, key_bucket(buckets)).hint("rebalance", BUCKET)
    dealt.write.partitionBy(BUCKET).parquet(path)
    return DailyArchive(dealt.sparkSession.read.schema(dealt.schema).parquet(path), archive.metrics, buckets)


def prepare_archive(trades: DataFrame, metrics: tuple[Metric, ...], rfqs: DataFrame | None = None) -> DailyArchive:
    """Roll the archive up once per scope; reuse it for many RFQ batches, or
    for ``rfqs`` alone if these are given."""
    scopes = list(dict.fromkeys(m.scope for m in metrics))
    needs: dict = {}
    for m in metrics:
        needs.setdefault(m.scope.name, set()).update(m.sums)
    combos = None if rfqs is None else rfqs.select(*COMBO_KEYS).distinct()
    return DailyArchive(asked_rollup(trades, scopes, accumulators_for(metrics), needs, combos), metrics)


def reachable_trades(trades: DataFrame, metrics: Iterable[Metric], first_as_of, last_as_of) -> DataFrame:
    """Drop trades no metric window can reach when every as-of date lies in
    [first_as_of, last_as_of].

    The bounds are literals, so the filter reaches the Parquet scan and skips
    row groups. It is exact: a trade before every window adds the same amount
    to both running totals a metric subtracts, and one after asOf to neither.
    """
    metrics = list(metrics)
    cond = F.col("TradeDate").isNotNull()
    starts = [m.start for m in metrics]
    if starts and all(s is not None and (s.fixed or s.lookback_days is not None) for s in starts):
        day = lambda text: F.lit(str(text)).cast("date")
        for s in starts:
            reached = day(s.fixed) if s.fixed else F.date_sub(day(first_as_of), s.lookback_days)
            first = reached if s is starts[0] else F.least(first, reached)
        cond = cond & (F.col("TradeDate") >= first)
    if metrics and all(m.end.lookback_days == 0 for m in metrics):
        cond = cond & (F.col("TradeDate") <= F.lit(str(last_as_of)).cast("date"))
    return trades.where(cond)


def with_as_of(rfqs: DataFrame, as_of=None) -> DataFrame:
    """RFQs with their as-of date: the given date for all, else their own
    ``asOf`` column, else today."""
    if as_of is not None:
        return rfqs.withColumn("asOf", F.lit(str(as_of)).cast("date"))
    if "asOf" in rfqs.columns:
        return rfqs
    return rfqs.withColumn("asOf", F.current_date())


def metric_table(rfqs: DataFrame, archive: DailyArchive) -> DataFrame:
    """Metric values per distinct (entityId, traderId, isin, asOf) of the RFQs.

    Each combination is looked up once per scope and the scope rows are
    folded back into one row per combination.
    """
    metrics = archive.metrics
    scopes = list(dict.fromkeys(m.scope for m in metrics))
    combos = rfqs.select(*COMBO_KEYS).distinct()
    values = scoped_metrics(archive.daily, combos, metrics)
    lookups = scoped_rows(combos, scopes, "rfq", *COMBO_KEYS)
    right = values.select(*[F.col(c).alias(f"_v{c}") for c in SCOPE_COLUMNS], F.col("asOf").alias("_vasOf"), *[m.name for m in metrics])
    # Null-safe on asOf too: an inner join on plain equality would infer a
    # not-null filter and push it into this branch only, and the two readers
    # of ``combos`` could then no longer share one exchange.
    cond = F.col("asOf").eqNullSafe(F.col("_vasOf"))
    for c in SCOPE_COLUMNS:
        cond = cond & (F.col(c) == F.col(f"_v{c}"))
    joined = lookups.join(right, on=cond, how="inner")
    return joined.groupBy(*COMBO_KEYS).agg(*[F.max(m.name).alias(m.name) for m in metrics])


def attach_metrics(rfqs: DataFrame, table: DataFrame, metrics: tuple[Metric, ...]) -> DataFrame:
    """Join the metric table back to every RFQ (null-safe on the four keys) and
    apply each metric's default."""
    right = table.select(*[F.col(k).alias(f"_c_{k}") for k in COMBO_KEYS], *[m.name for m in metrics])
    cond = None
    for k in COMBO_KEYS:
        c = F.col(k).eqNullSafe(F.col(f"_c_{k}"))
        cond = c if cond is None else cond & c
    joined = rfqs.join(right, on=cond, how="left")
    out = [c for c in rfqs.columns]
    values = [F.coalesce(F.col(m.name), F.lit(m.default).cast(m.dtype)).alias(m.name) for m in metrics]
    return joined.select(*out, *values)


def decorate(
    rfqs: DataFrame,
    trades: DataFrame | None = None,
    *,
    as_of=None,
    compat: bool = False,
    metrics: Iterable[Metric | WindowMetric] | None = None,
    extra_metrics: Iterable[Metric | WindowMetric] = (),
    since: Mapping[str, str] | None = None,
    archive: DailyArchive | None = None,
    as_of_range: tuple | None = None,
) -> DataFrame:
    """Enrich every RFQ with trade statistics.

    Keeps every RFQ row and column and appends one non-null column per metric.
    ``compat`` selects the legacy application's twelve values; ``since`` pins
    named metrics' first dates; ``extra_metrics`` adds custom ones, of any
    aggregate (``WindowMetric``), which may lack a default. Pass a prepared
    ``archive`` to reuse one daily rollup across calls. When every
    asOf is known to lie in ``as_of_range`` (first, last), or ``as_of`` fixes
    it, only trades some window can reach are read.
    """
    everything = resolve_metrics(compat, metrics, extra_metrics, since)
    chosen = tuple(m for m in everything if isinstance(m, Metric))
    windowed = [m for m in everything if isinstance(m, WindowMetric)]
    if trades is None and (archive is None or windowed):
        raise ValueError("pass trades; a prepared archive serves only metrics read from running totals")
    known = (as_of, as_of) if as_of is not None else as_of_range
    reachable = lambda some: reachable_trades(trades, some, *known) if known is not None else trades
    dated = with_as_of(rfqs, as_of)
    out = dated
    if chosen:
        if archive is None:
            archive = prepare_archive(reachable(chosen), chosen, dated)
        elif archive.metrics != chosen:
            held: dict = {}
            for m in archive.metrics:
                held.setdefault(m.scope, set()).update(m.sums)
            if any(not set(m.sums) <= held.get(m.scope, set()) for m in chosen):
                raise ValueError("the prepared archive lacks scopes or accumulators these metrics need")
            archive = DailyArchive(archive.daily, chosen)
        out = attach_metrics(dated, metric_table(dated, archive), chosen)
    if not windowed:
        return out
    for m in windowed:
        values = attach_window_metrics(dated.select(*COMBO_KEYS).distinct(), reachable([m]), [m])
        out = attach_metrics(out, values, (m,))
    return out.select(*dated.columns, *[m.name for m in everything])
