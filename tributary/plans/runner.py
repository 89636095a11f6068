"""Running a feed: ordered steps over one hub, with an audit that is also the commit log.

A hub table is a set of folders: those the run started from, and the outputs of the
committed steps that wrote to it. An append step adds a folder. A merge step (customers)
rewrites the buckets that hold changed rows, and adds its new rows. Each step:

1. builds its rows from the sources and the hub as earlier steps left it;
2. gives new dimension rows surrogate ids that no row has had before;
3. writes them to a fresh attempt folder, counting them on the way;
4. appends one audit row (feed, step, target, rows, status, error, time).

Only steps with an 'ok' audit row count, so a step that failed, or a run
that stopped between writing and auditing, leaves nothing behind that a
later read would see. Restarting with the same run folder skips steps and redoes the rest, including committed steps
that read or wrote a table which a redone step writes: the end state equals one uninterrupted run and no
step's rows count twice. A failed step does not stop later steps
unless the run is strict.

A run over a lasting ``Hub`` starts from its last published version; ``publish`` makes what the run
leaves the next one. Until then no other reader sees any of it.
"""

from __future__ import annotations

import time
import traceback
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import ntz
from tributary.operators import Changes, assign_keys, max_id
from tributary.plans import feed_a, feed_b
from tributary.plans.params import DEFAULT, FeedParams
from tributary.session import new_run_dir
from tributary.sources.hub import Hub, Part, merged_parts, read_parts, write_merge
from tributary.sources.journal import Journal
from tributary.sources.remote import RemoteSource
from tributary.sources.schemas import HUB_SCHEMAS, ID_COLUMNS
from tributary.sources.tables import Tables

AUDIT_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()), T.StructField("feed", T.StringType()),
    T.StructField("step", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("mode", T.StringType()), T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.LongType()), T.StructField("output", T.StringType()),
    T.StructField("hub_reads", T.ArrayType(T.StringType())),
    T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("replaced", T.ArrayType(T.IntegerType())),
])


@dataclass(frozen=True)
class Step:
    name: str
    feed: str
    target: str
    mode: str                                   # 'append' or 'merge'
    build: Callable[["FeedRun"], DataFrame | Changes]


@dataclass(frozen=True)
class Output:
    """What a committed step wrote: one folder, for a merge with folders of ``buckets`` that stand for all ``replaced`` ones."""

    mode: str
    path: str
    buckets: Sequence[int] = ()
    replaced: Sequence[int] = ()

    def after(self, parts: list[Part]) -> list[Part]:
        """The table's folders with this step's rows."""
        return [*parts, Part(self.path)] if self.mode == "append" else merged_parts(parts, self.path, self.buckets, self.replaced)


class StepFailed(RuntimeError):
    pass


class FeedRun:
    """One run over a hub: a lasting ``Hub``, or plain tables, of which ``base_tables`` are present."""

    def __init__(self, spark: SparkSession, sources: Tables, hub: Tables | Hub, run_root: str,
                 base_tables: Sequence[str] = ("hub_customer", "hub_domain"), params: FeedParams = DEFAULT,
                 remote: RemoteSource | None = None):
        self.spark, self.sources, self.hub_base, self.run_root = spark, sources, hub, run_root.rstrip("/")
        self.params = params
        if isinstance(hub, Hub):
            started = Journal(spark, f"{self.run_root}/started")
            started.add(1, {"version": hub.latest()[0]})            # a restarted run keeps the version it began with
            self.version = started.entry(1)["version"]
            self.base = hub.version(self.version)
        else:
            self.base = {t: [Part(hub.path(t))] for t in base_tables}
        self.remote = remote or RemoteSource(spark, root=sources.root)
        self.outputs: dict[str, list[Output]] = {t: [] for t in HUB_SCHEMAS}
        self.done: dict[str, str] = {}
        self._hub_reads: dict[str, set[str]] = {}
        self._reading: set[str] = set()
        self._max_ids: dict[str, int] = {}
        self._reads: dict[tuple[str, str], DataFrame] = {}
        self._seq = 0
        self._restore()

    @classmethod
    def start(cls, spark: SparkSession, root: str, label: str, **kw) -> "FeedRun":
        """A new run whose sources and base hub both live under ``root``."""
        tables = Tables(spark, root)
        return cls(spark, tables, tables, new_run_dir(spark, label), **kw)

    # ------------------------------------------------------------ state
    @property
    def audit_path(self) -> str:
        return f"{self.run_root}/audit.parquet"

    def _audit_exists(self) -> bool:
        """Checked first, so a fresh run does not read (and log) a missing file."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.audit_path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(path)

    def audit(self) -> DataFrame:
        empty = self.spark.createDataFrame([], AUDIT_SCHEMA)
        if not self._audit_exists():
            return empty
        try:
            return self.spark.read.parquet(self.audit_path).orderBy("seq")
        except AnalysisException:
            return empty

    def _restore(self) -> None:
        for r in self.audit().orderBy("seq").collect():
            self._seq = max(self._seq, r["seq"])
            if r["status"] == "ok" and r["step"] not in self.done:
                self.done[r["step"]] = r["output"]
                self._hub_reads[r["step"]] = set(r["hub_reads"])
                self.outputs[r["target"]].append(Output(r["mode"], r["output"], r["buckets"], r["replaced"]))
            elif r["status"] == "superseded":
                self._forget(r["step"], r["target"])

    def _forget(self, step: str, target: str) -> None:
        path = self.done.pop(step)
        self.outputs[target] = [o for o in self.outputs[target] if o.path != path]
        self._max_ids.pop(target, None)

    def _supersede_dependents(self, step: Step, later: Sequence[Step]) -> None:
        """Committed later steps that saw, or wrote, what ``step`` is about to write are to run again."""
        changed = {step.target}
        for other in later:
            if other.name in self.done and (other.target in changed or self._hub_reads[other.name] & changed):
                self._log(other, 0, "superseded", f"redone after {step.name}", 0, None)
                self._forget(other.name, other.target)
                changed.add(other.target)

    def _log(self, step: Step, rows: int, status: str, error: str | None, elapsed: int, output: Output | None) -> None:
        self._seq += 1
        row = (self._seq, step.feed, step.name, step.target, step.mode, rows, status, error, elapsed, output and output.path,
               sorted(self._hub_reads.get(step.name, ())), list(output.buckets) if output else [], list(output.replaced) if output else [])
        self.spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.audit_path)

    def _read_once(self, kind: str, tables: Tables, name: str) -> DataFrame:
        """Each input table is read, and its schema checked, once per run."""
        key = (kind, name)
        if key not in self._reads:
            self._reads[key] = tables.read(name)
        return self._reads[key]

    def src(self, name: str) -> DataFrame:
        return self._read_once("src", self.sources, name)

    def parts(self, name: str) -> list[Part]:
        """The folders that hold a hub table's rows as the run has left it so far."""
        return reduce(lambda parts, output: output.after(parts), self.outputs[name], self.base.get(name, []))

    def _rows(self, name: str, parts: Sequence[Part]) -> DataFrame:
        if isinstance(self.hub_base, Hub):
            return read_parts(self.spark, name, parts)
        given = set(self.base.get(name, []))                         # plain tables are read, and checked, once
        rows = read_parts(self.spark, name, [p for p in parts if p not in given])
        return self._read_once("hub", self.hub_base, name).unionByName(rows) if given & set(parts) else rows

    def hub(self, name: str) -> DataFrame:
        self._reading.add(name)
        return self._rows(name, self.parts(name))

    def step_output(self, step: str) -> DataFrame:
        """The rows that a committed append step added."""
        target = next(t for t, outs in self.outputs.items() if any(o.path == self.done[step] for o in outs))
        return self.spark.read.schema(HUB_SCHEMAS[target]).parquet(self.done[step])

    # ------------------------------------------------------------ running
    def run(self, steps: Sequence[Step], strict: bool = False, max_steps: int | None = None) -> DataFrame:
        """Run the steps not yet committed, in order; returns the audit of this run folder."""
        for i, step in enumerate(steps):
            if max_steps is not None and i >= max_steps:
                break
            if step.name in self.done:
                continue
            self._supersede_dependents(step, steps[i + 1:])
            error = self._run_step(step)
            if error and strict:
                raise StepFailed(f"step {step.name} failed: {error}")
        return self.audit()

    def _run_step(self, step: Step) -> str | None:
        t0 = time.monotonic()
        path = f"{self.run_root}/steps/{step.name}/attempt-{uuid.uuid4().hex[:12]}.parquet"
        rows, status, error, output = 0, "ok", None, None
        self._reading = set()
        try:
            built = step.build(self)
            output, rows = (self._merge if isinstance(built, Changes) else self._append)(step.target, built, path)
        except Exception as exc:  # recorded in the audit; later steps still run
            status, error = "failed", f"{type(exc).__name__}: {exc}"
            if not str(exc):
                error = traceback.format_exc(limit=2)
        self._hub_reads[step.name] = set(self._reading)
        self._log(step, int(rows), status, error, int((time.monotonic() - t0) * 1000), output)
        if output:
            self.done[step.name] = path
            self.outputs[step.target].append(output)
        return error

    def _append(self, table: str, rows: DataFrame, path: str) -> tuple[Output, int]:
        """Write new rows, with ids if the table has its own; returns how many there are."""
        id_col = ID_COLUMNS.get(table)
        if id_col and id_col not in rows.columns:
            rows = assign_keys(rows, id_col, self.new_ids(table))
        counted = Observation()
        rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in HUB_SCHEMAS[table].fields]).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return Output("append", path), counted.get["rows"]

    def _merge(self, table: str, changes: Changes, path: str) -> tuple[Output, int]:
        """Rewrite the buckets with changed rows, and rows that are in no bucket yet; returns how many rows change or are new."""
        buckets, changed = write_merge(table, self.parts(table), lambda parts: self._rows(table, parts), changes, path)
        return Output("merge", path, buckets, sorted(changed)), sum(changed.values()) + changes.inserts.count()

    def new_report(self, step: str) -> str:
        """A new folder for what one attempt at a step reports besides its rows."""
        return f"{self.run_root}/reports/{step}/attempt-{uuid.uuid4().hex[:12]}"

    def new_ids(self, table: str) -> Callable[[int], int]:
        """Reserves ids for a table: given how many, returns the one before the first."""
        def reserve(n: int) -> int:
            if isinstance(self.hub_base, Hub):
                return self.hub_base.reserve_ids(table, n)
            if table not in self._max_ids:                          # scanned once a run, then advanced by each reservation
                self._max_ids[table] = max_id(self._rows(table, self.parts(table)), ID_COLUMNS[table])
            self._max_ids[table] += n
            return self._max_ids[table] - n

        return reserve

    def publish(self) -> int:
        """Make the hub as this run leaves it the next published version; returns its number."""
        return self.hub_base.publish(self.version, {t: self.parts(t) for t in HUB_SCHEMAS})

    def result(self) -> DataFrame:
        """The hub tables that the run changed, and its audit, in one table.

        ``table_name`` says where a row belongs (``load_audit`` for the audit); ``row`` holds its
        columns as JSON, NULLs included.
        """
        tables = {t: self.hub(t) for t, written in self.outputs.items() if written}
        tables["load_audit"] = self.audit().drop("output", "hub_reads", "buckets", "replaced")
        packed = [df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
                  for name, df in tables.items()]
        return reduce(DataFrame.unionByName, packed)


# ---------------------------------------------------------------- the two feeds

def with_insertion_time(df: DataFrame, params: FeedParams) -> DataFrame:
    return df.withColumn("ins_dt", ntz(params.run_ts))


def feed_a_steps(params: FeedParams = DEFAULT, repaired: bool = False) -> list[Step]:
    """Server, product, add-on domains, base domains, customers, then the three link tables."""
    addon = feed_a.load_a_domain_addon_repaired if repaired else feed_a.load_a_domain_addon
    base = feed_a.load_a_domain_base_repaired if repaired else feed_a.load_a_domain_base
    server = feed_a.load_a_server_repaired if repaired else feed_a.load_a_server
    return [
        Step("a_server", "A", "hub_server", "append",
             lambda r: server(r.src("servers"), r.hub("hub_server"))),
        Step("a_product", "A", "hub_product", "append",
             lambda r: feed_a.load_a_product(r.src("gl_ref"), r.hub("hub_product"))),
        Step("a_domain_addon", "A", "hub_domain", "append",
             lambda r: addon(r.src("user_product"), r.src("gl_ref"), r.hub("hub_domain"), r.params)),
        Step("a_domain_base", "A", "hub_domain", "append",
             lambda r: base(r.src("userfile"), r.hub("hub_domain"))),
        Step("a_customer", "A", "hub_customer", "merge",
             lambda r: feed_a.customer_changes(r.src("userfile"), r.src("dealers"), r.src("subchannels"), r.hub("hub_customer"),
                                               r.new_ids("hub_customer"), r.params, repaired, r.new_report("a_customer"))),
        Step("a_cust_prod", "A", "hub_cust_prod", "append",
             lambda r: feed_a.load_a_cust_prod(r.src("userfile"), r.src("user_product"), r.src("gl_ref"),
                                               r.hub("hub_customer"), r.hub("hub_product"), r.hub("hub_server"),
                                               r.hub("hub_cust_prod"), r.params, repaired)),
        Step("a_customer_domain", "A", "hub_customer_domain", "append",
             lambda r: feed_a.load_a_customer_domain(r.src("user_product"), r.src("userfile"),
                                                     r.hub("hub_customer"), r.hub("hub_domain"),
                                                     r.hub("hub_customer_domain"), repaired)),
        Step("a_cust_prod_domain", "A", "hub_cust_prod_domain", "append",
             lambda r: feed_a.load_a_cust_prod_domain(r.src("user_product"), r.hub("hub_customer"),
                                                      r.hub("hub_domain"), r.hub("hub_product"),
                                                      r.hub("hub_cust_prod"), r.hub("hub_cust_prod_domain"),
                                                      r.params, repaired)),
    ]


def feed_b_steps(params: FeedParams = DEFAULT, repaired: bool = False) -> list[Step]:
    """Server, customer, product (remote catalogue), domain, then the three link tables."""
    domain = feed_b.load_b_domain_repaired if repaired else feed_b.load_b_domain
    return [
        Step("b_server", "B", "hub_server", "append",
             lambda r: feed_b.load_b_server(r.src("b_server"), r.hub("hub_server"), r.params, repaired)),
        Step("b_customer", "B", "hub_customer", "append",
             lambda r: with_insertion_time(feed_b.load_b_customer(r.src("b_customer"), r.hub("hub_customer"), r.params,
                                                      repaired), r.params)),
        Step("b_product", "B", "hub_product", "append",
             lambda r: feed_b.load_b_product(r.remote.read("gl_ref"), r.hub("hub_product"))),
        Step("b_domain", "B", "hub_domain", "append",
             lambda r: domain(r.src("b_acctprod"), r.src("b_customer"), r.src("gl_ref"), r.hub("hub_domain"),
                              r.params)),
        Step("b_cust_prod", "B", "hub_cust_prod", "append",
             lambda r: feed_b.load_b_cust_prod(r.src("b_acctprod"), r.src("b_account"), r.src("b_acctprod_sh"), r.src("b_product"),
                                               r.hub("hub_customer"), r.hub("hub_product"), r.hub("hub_server"),
                                               r.hub("hub_cust_prod"), r.params, repaired)),
        Step("b_customer_domain", "B", "hub_customer_domain", "append",
             lambda r: feed_b.load_b_customer_domain(r.src("b_acctprod"), r.src("b_customer"),
                                                     r.hub("hub_customer"), r.hub("hub_domain"),
                                                     r.hub("hub_customer_domain"), r.params, repaired)),
        Step("b_cust_prod_domain", "B", "hub_cust_prod_domain", "append",
             lambda r: feed_b.load_b_cust_prod_domain(r.src("b_acctprod"), r.src("b_customer"),
                                                      r.hub("hub_customer"), r.hub("hub_domain"),
                                                      r.hub("hub_product"), r.hub("hub_cust_prod"),
                                                      r.hub("hub_customer_domain"),
                                                      r.hub("hub_cust_prod_domain"), r.params, repaired)),
    ]


def steps_named(steps: Sequence[Step], *names: str) -> list[Step]:
    by_name = {s.name: s for s in steps}
    return [by_name[n] for n in names]
