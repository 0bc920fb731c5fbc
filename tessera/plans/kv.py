"""Jobs over the command log of a key-value cache.

Replay order within a ``(db, key)`` is ``(ts, seq)``; command names are
case-insensitive.  Each data type is rebuilt in the way that spreads best:

* sets, hashes and sorted sets are reduced per *member or field*: the newest
  add/remove of a member competes with the newest ``DEL`` of its key, so a hot
  key's members are spread over many tasks and aggregated map-side;
* lists follow a queue: the final list is the pushes after the last ``DEL``
  minus as many tail elements as pops succeeded, and the successful pops
  follow from running push/pop balances (a reflected walk);
* strings have expiry, counters and conditional commands, so they are folded
  with a small Python state machine streamed through ``mapInPandas``
  (:mod:`tessera.operators.fold`).  A valid ``SET`` or a ``DEL`` fixes the
  state regardless of the past, so each key's history is cut there into
  segments folded independently; the final state folds only the last one.
"""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.timeutil import MICROS_PER_SECOND, to_micros
from tessera.operators.fold import Folder, fold_by_key
from tessera.operators.iterate import materialize
from tessera.operators.ordered import running_extremes
from tessera.operators.topk import top_k
from tessera.sources.tables import read_table

END = "2026-02-15T00:00:00Z"
HOURS_FROM = "2026-02-01T01:00:00Z"
HOUR_US = 3600 * MICROS_PER_SECOND
# Commands that give a key a non-string type; such keys leave string replay.
TYPED_WRITES = ("HSET", "HDEL", "LPUSH", "RPOP", "SADD", "SREM", "ZADD", "ZINCRBY")
# Commands that only read.
READS = ("GET", "HGET")
LAST_US = 253_402_300_799_999_999  # end of the year 9999
INT64_MIN = -(2 ** 63)
INT64_MAX = 2 ** 63 - 1
_INT_RE = re.compile(r"^[+-]?[0-9]+$")
_POS_INT_RE = re.compile(r"^[0-9]+$")
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def normalized(commands: DataFrame) -> DataFrame:
    """Add ``c`` (upper-case command) and ``ns`` (key text before the first ':')."""
    return (commands.withColumn("c", F.upper("cmd"))
            .withColumn("ns", F.substring_index("key", ":", 1)))


def namespace(key: Column) -> Column:
    return F.substring_index(key, ":", 1)


def _keyed(commands: DataFrame) -> DataFrame:
    return normalized(commands).filter(F.col("key").isNotNull())


def _keys_of(commands: DataFrame, names) -> DataFrame:
    return (commands.filter(F.col("c").isin(*names)).select("db", "key").distinct())


# ---------------------------------------------------------------------------
# String replay: a per-key fold.

def _parse_int(text):
    if text is None or not _INT_RE.match(text):
        return None
    value = int(text)
    return value if INT64_MIN <= value <= INT64_MAX else None


def _set_expiry(args, ts):
    """(ok, expiry_us) for a SET argument list."""
    if len(args) == 1:
        return True, None
    if len(args) == 3 and args[1].upper() == "EX" and _POS_INT_RE.match(args[2]):
        seconds = _parse_int(args[2])
        if seconds:
            return True, _expiry(ts, seconds)
    return False, None


def _expiry(ts, seconds):
    """When a key expires; not after the last instant a timestamp shows."""
    return min(ts + seconds * MICROS_PER_SECOND, LAST_US)


class StringFolder(Folder):
    """Replays one string key at a time; rows arrive sorted by (ts, seq).

    ``emit`` picks the output: ``final`` (db, key, value, expire_us) for keys
    live at ``end_us``; ``intervals`` (db, key, live_from_us, end_us,
    end_by_cmd) for every live period; ``gets`` (db, key, seq, hit);
    ``failures`` (seq, reason).
    """

    def __init__(self, end_us: int, emit: str):
        self.end_us = end_us
        self.emit = emit

    def start(self, key):
        self.db, self.key = int(key[0]), key[1]
        self.value = None
        self.expiry = None
        self.live_from = None
        self.next_reset = None
        self.first_chunk = True
        return []

    def _close(self, at, by_cmd, out):
        if self.live_from is not None and self.emit == "intervals":
            out.append((self.db, self.key, self.live_from, at, by_cmd))
        self.live_from = None

    def feed(self, rows):
        out = []
        if self.first_chunk and "row_next_ts" in rows:
            nxt = rows["row_next_ts"][0]
            self.next_reset = None if pd.isna(nxt) else int(nxt)
        self.first_chunk = False
        for ts, seq, c, args in zip(rows["ts_us"], rows["seq"], rows["c"], rows["args"]):
            ts, seq = int(ts), int(seq)
            args = list(args) if args is not None else []
            if self.value is not None and self.expiry is not None and self.expiry <= ts:
                self._close(self.expiry, False, out)
                self.value, self.expiry = None, None
            was_live = self.value is not None
            failure = None
            if c == "SET":
                ok, exp = _set_expiry(args, ts)
                if ok:
                    self.value, self.expiry = args[0], exp
                else:
                    failure = "syntax"
            elif c == "DEL":
                self.value, self.expiry = None, None
            elif c in ("INCR", "INCRBY"):
                delta = 1 if c == "INCR" else (_parse_int(args[0]) if len(args) == 1 else None)
                current = 0 if self.value is None else _parse_int(self.value)
                total = None if delta is None or current is None else current + delta
                if total is None or total < INT64_MIN or total > INT64_MAX:
                    failure = "not_integer"
                else:
                    self.value = str(total)
            elif c == "EXPIRE":
                n = _parse_int(args[0]) if len(args) == 1 else None
                if self.value is not None and n is not None:
                    if n > 0:
                        self.expiry = _expiry(ts, n)
                    else:
                        self.value, self.expiry = None, None
            elif c == "PERSIST":
                if self.value is not None:
                    self.expiry = None
            elif c == "GET" and self.emit == "gets":
                out.append((self.db, self.key, seq, self.value is not None))
            if failure and self.emit == "failures":
                out.append((seq, failure))
            if self.value is not None and not was_live:
                self.live_from = ts
            elif self.value is None and was_live:
                self._close(ts, True, out)
        return out

    def end(self):
        out = []
        if self.value is not None and self.next_reset is not None:
            # The segment ends where the key's next SET or DEL fixes a new state.
            if self.expiry is not None and self.expiry <= self.next_reset:
                self._close(self.expiry, False, out)
            else:
                self._close(self.next_reset, True, out)
            return out
        if self.value is not None and self.expiry is not None and self.expiry <= self.end_us:
            self._close(self.expiry, False, out)
            self.value, self.expiry = None, None
        if self.value is not None:
            self._close(self.expiry, False, out)
            if self.emit == "final":
                out.append((self.db, self.key, self.value, self.expiry))
        return out


def _string_commands(commands: DataFrame) -> DataFrame:
    """Commands on string-typed keys (keys never written as another type)."""
    keyed = _keyed(commands)
    typed = _keys_of(keyed, TYPED_WRITES)
    return (keyed.join(typed, ["db", "key"], "left_anti")
            .select("db", "key", F.unix_micros("ts").alias("ts_us"), "seq", "c", "args"))


def _is_reset() -> Column:
    """A command that fixes a string key's state whatever came before: a valid SET, or DEL."""
    valid_set = (F.col("c") == "SET") & (
        (F.size("args") == 1)
        | ((F.size("args") == 3) & (F.upper(F.get(F.col("args"), 1)) == "EX")
           & F.get(F.col("args"), 2).rlike("^[0-9]+$")
           & (F.get(F.col("args"), 2).try_cast("bigint") > 0)))
    return valid_set | (F.col("c") == "DEL")


def _suffix_from_last_reset(cmds: DataFrame) -> DataFrame:
    """Commands from each key's last state-fixing command (valid SET, or DEL) on."""
    resets = (cmds.filter(_is_reset())
              .groupBy("db", "key").agg(F.max(F.struct("ts_us", "seq")).alias("r")))
    return (cmds.join(resets, ["db", "key"], "left")
              .filter(F.col("r").isNull()
                      | (F.struct("ts_us", "seq") >= F.col("r")))
              .drop("r"))


def _segments(cmds: DataFrame) -> DataFrame:
    """Cut each key's commands into segments that start at a state-fixing command.

    A segment replays on its own: its first command fixes the state (or the
    key starts absent).  Adds ``seg_ts``/``seg_seq`` (the segment's first
    reset, -1 before any) and ``row_next_ts`` (ts of the key's next reset,
    null if none).  The running extremes are computed per (key, hour), so a
    hot key is cut without one window partition holding all of it.
    """
    reset_o = F.when(_is_reset(), F.struct("ts_us", "seq"))
    cut = running_extremes(
        materialize(cmds), ["db", "key"], ["ts_us", "seq"],
        F.floor(F.col("ts_us") / HOUR_US).cast("bigint"),
        [("seg", reset_o, "max_upto"), ("nxt", reset_o, "min_after")])
    return cut.select("db", "key", "ts_us", "seq", "c", "args",
                      F.coalesce(F.col("seg.ts_us"), F.lit(-1)).alias("seg_ts"),
                      F.coalesce(F.col("seg.seq"), F.lit(-1)).alias("seg_seq"),
                      F.col("nxt.ts_us").alias("row_next_ts"))


def _counter_state(cmds: DataFrame) -> DataFrame:
    """Values of the keys that only counted since their last SET or DEL: (db, key, value).

    Such a value is a sum, which tasks add up before the shuffle.  Keys that
    could expire, hold no integer or might have overflowed on the way are left out.
    """
    first = _is_reset() & (F.col("c") == "SET")
    amount = F.when(F.col("c") == "INCR", F.lit("1")).when(
        (F.col("c") == "INCRBY") & (F.size("args") == 1), F.get(F.col("args"), 0))
    # A command whose amount is no 64-bit integer fails and changes nothing.
    amount = F.when(amount.rlike(_INT_RE.pattern), amount.try_cast("bigint")).cast("decimal(38,0)")
    sums = cmds.groupBy("db", "key").agg(
        F.max(F.when(first, F.get(F.col("args"), 0))).alias("text"),
        F.count(F.when((first & (F.size("args") > 1)) | (F.col("c") == "EXPIRE"), 1)).alias("n_expiries"),
        F.sum(amount).alias("total"), F.sum(F.abs(amount)).alias("moved"))
    start = F.when(F.col("text").isNull(), F.lit(0)).when(
        F.col("text").rlike(_INT_RE.pattern), F.col("text").try_cast("bigint")).cast("decimal(38,0)")
    return (sums.filter("n_expiries = 0").withColumn("start", start)
            .filter(F.abs("start") + F.col("moved") <= F.lit(INT64_MAX))
            .select("db", "key", (F.col("start") + F.col("total")).cast("bigint").cast("string")
                    .alias("value")))


def string_state(commands: DataFrame, end: str = END) -> DataFrame:
    """Final value and expiry of every live string key at ``end``.

    Reads change nothing and are dropped first; counters are summed
    (:func:`_counter_state`), all other keys are replayed from their last reset.
    """
    writes = _string_commands(commands).filter(~F.col("c").isin(*READS))
    cmds = materialize(_suffix_from_last_reset(writes))
    counters = materialize(_counter_state(cmds))
    others = cmds.join(counters, ["db", "key"], "left_anti")
    out = _string_fold(others, "final", "db int, key string, value string, expire_us bigint", end)
    return (out.select("db", "key", "value", F.timestamp_micros("expire_us").alias("expire_at"))
            .unionByName(counters.withColumn("expire_at", F.lit(None).cast("timestamp"))))


def _string_fold(cmds: DataFrame, emit: str, schema: str, end: str = END) -> DataFrame:
    end_us = to_micros(end)
    return fold_by_key(cmds, ["db", "key"], ["ts_us", "seq"],
                       lambda: StringFolder(end_us, emit), schema)


def _segment_fold(commands: DataFrame, emit: str, schema: str) -> DataFrame:
    """Fold every segment of every string key on its own (see :func:`_segments`)."""
    end_us = to_micros(END)
    return fold_by_key(_segments(_string_commands(commands)),
                       ["db", "key", "seg_ts", "seg_seq"], ["ts_us", "seq"],
                       lambda: StringFolder(end_us, emit), schema)


def aof_rewrite(state: DataFrame) -> DataFrame:
    """The shortest log rebuilding the string state: one SET per live key."""
    millis = F.floor(F.unix_micros("expire_at") / 1000).cast("bigint").cast("string")
    args = F.when(F.col("expire_at").isNull(), F.array("value")).otherwise(
        F.array(F.col("value"), F.lit("PXAT"), millis))
    return state.select("db", "key", F.lit("SET").alias("cmd"), args.alias("args"))


def live_intervals(commands: DataFrame) -> DataFrame:
    """Periods in which each string key was live: (db, key, live_from_us, end_us, end_by_cmd)."""
    return _segment_fold(commands, "intervals",
                         "db int, key string, live_from_us bigint, end_us bigint, end_by_cmd boolean")


def keys_alive_hourly(commands: DataFrame, hours_from: str = HOURS_FROM,
                      hours_to: str = END) -> DataFrame:
    """Live string keys per namespace at the end of every hour."""
    first_h, last_h = to_micros(hours_from), to_micros(hours_to)
    iv = live_intervals(commands)
    start = (F.floor(F.col("live_from_us") / HOUR_US).cast("bigint") + 1) * HOUR_US
    stop = (F.when(F.col("end_us").isNull(), F.lit(last_h))
            .when(F.col("end_by_cmd"), F.floor(F.col("end_us") / HOUR_US).cast("bigint") * HOUR_US)
            .otherwise(F.floor((F.col("end_us") - 1) / HOUR_US).cast("bigint") * HOUR_US))
    bounded = (iv.withColumn("h0", F.greatest(start, F.lit(first_h)))
               .withColumn("h1", F.least(stop, F.lit(last_h)))
               .filter(F.col("h0") <= F.col("h1")))
    # A key's live periods share no hour end, so keys alive are a running sum of
    # +1 at a period's first hour end and -1 after its last.
    steps = bounded.select("db", namespace(F.col("key")).alias("namespace"), F.explode(F.array(
        F.struct(F.col("h0").alias("h"), F.lit(1).alias("step")),
        F.struct((F.col("h1") + HOUR_US).alias("h"), F.lit(-1).alias("step")))).alias("s"))
    changes = steps.groupBy("db", "namespace", "s.h").agg(F.sum("s.step").alias("change"))
    by_hour = Window.partitionBy("db", "namespace").orderBy("h")
    levels = changes.select("db", "namespace", "h", F.sum("change").over(by_hour).alias("n_keys"),
                            F.lead("h").over(by_hour).alias("next_h")).filter("n_keys > 0")
    return (levels.withColumn("h", F.explode(F.sequence("h", F.col("next_h") - HOUR_US, F.lit(HOUR_US))))
            .select(F.timestamp_micros("h").alias("hour_end"), "db", "namespace", "n_keys"))


def get_outcomes(commands: DataFrame) -> DataFrame:
    """Hit or miss of every GET on a string-scope key (db, key, seq, hit)."""
    return _segment_fold(commands, "gets", "db int, key string, seq bigint, hit boolean")


def cache_hit_ratio(commands: DataFrame) -> DataFrame:
    """GET hit ratio per database and namespace."""
    return (get_outcomes(commands)
            .groupBy("db", namespace(F.col("key")).alias("namespace"))
            .agg(F.count("*").alias("n_get"), F.count(F.when(F.col("hit"), 1)).alias("n_hit"))
            .withColumn("hit_ratio", F.col("n_hit") / F.col("n_get")))


def error_commands(commands: DataFrame) -> DataFrame:
    """Commands that fail under the replay rules, with the reason."""
    counters = (_segment_fold(commands, "failures", "seq bigint, reason string")
                .filter(F.col("reason") == "not_integer"))
    keyed = normalized(commands)
    set_ok = ((F.size("args") == 1)
              | ((F.size("args") == 3) & (F.upper(F.get(F.col("args"), 1)) == "EX")
                 & F.get(F.col("args"), 2).rlike("^[0-9]+$")
                 & (F.get(F.col("args"), 2).try_cast("bigint") > 0)))
    score_ok = F.get(F.col("args"), 0).rlike(DECIMAL_PATTERN)
    stateless = keyed.select("seq", F.when(
        (F.col("c") == "SET") & ~set_ok, "syntax").when(
        (F.col("c") == "HSET") & ((F.size("args") == 0) | (F.size("args") % 2 == 1)), "syntax").when(
        F.col("c").isin("ZADD", "ZINCRBY") & ((F.size("args") < 2) | ~score_ok), "not_number")
        .alias("reason")).filter(F.col("reason").isNotNull())
    failures = counters.unionByName(stateless).dropDuplicates(["seq"])
    return (failures.join(commands.select("seq", "ts", "db", "key", "cmd"), "seq")
            .select("seq", "ts", "db", "key", "cmd", "reason"))


# ---------------------------------------------------------------------------
# Member-wise replays.

def _order(ts: str = "ts", seq: str = "seq", pos: str | None = None) -> Column:
    fields = [F.col(ts).alias("ts"), F.col(seq).alias("seq")]
    fields.append((F.col(pos) if pos else F.lit(-1)).cast("int").alias("pos"))
    return F.struct(*fields)


def _last_del(keyed: DataFrame, scope: DataFrame) -> DataFrame:
    return (keyed.filter(F.col("c") == "DEL").join(scope, ["db", "key"], "left_semi")
            .groupBy("db", "key").agg(F.max(_order()).alias("del_at")))


def set_members(commands: DataFrame) -> DataFrame:
    """Final members of every set key."""
    keyed = _keyed(commands)
    scope = _keys_of(keyed, ["SADD"])
    events = (keyed.filter(F.col("c").isin("SADD", "SREM"))
              .join(scope, ["db", "key"], "left_semi")
              .select("db", "key", "ts", "seq", "c", F.explode("args").alias("member")))
    newest = events.groupBy("db", "key", "member").agg(
        F.max(F.struct(_order().alias("o"), (F.col("c") == "SADD").alias("add"))).alias("m"))
    return (newest.join(_last_del(keyed, scope), ["db", "key"], "left")
            .filter(F.col("m.add") & (F.col("del_at").isNull() | (F.col("m.o") > F.col("del_at"))))
            .select("db", "key", "member"))


def hash_fields(commands: DataFrame) -> DataFrame:
    """Final field values of every hash key."""
    keyed = _keyed(commands)
    scope = _keys_of(keyed, ["HSET"])
    hset = (keyed.filter((F.col("c") == "HSET") & (F.size("args") > 0)
                         & (F.size("args") % 2 == 0))
            .join(scope, ["db", "key"], "left_semi")
            .select("db", "key", "ts", "seq", F.posexplode("args").alias("i", "a"))
            .withColumn("pair", F.floor(F.col("i") / 2).cast("int")))
    sets = (hset.groupBy("db", "key", "ts", "seq", "pair")
            .agg(F.max(F.when(F.col("i") % 2 == 0, F.col("a"))).alias("field"),
                 F.max(F.when(F.col("i") % 2 == 1, F.col("a"))).alias("value"))
            .select("db", "key", "field", _order(pos="pair").alias("o"),
                    F.lit(True).alias("present"), "value"))
    dels = (keyed.filter(F.col("c") == "HDEL").join(scope, ["db", "key"], "left_semi")
            .select("db", "key", F.posexplode("args").alias("i", "field"), "ts", "seq")
            .select("db", "key", "field", _order(pos="i").alias("o"),
                    F.lit(False).alias("present"), F.lit(None).cast("string").alias("value")))
    newest = (sets.unionByName(dels).groupBy("db", "key", "field")
              .agg(F.max(F.struct("o", "present", "value")).alias("m")))
    return (newest.join(_last_del(keyed, scope), ["db", "key"], "left")
            .filter(F.col("m.present")
                    & (F.col("del_at").isNull() | (F.col("m.o") > F.col("del_at"))))
            .select("db", "key", "field", F.col("m.value").alias("value")))


def sorted_set_scores(commands: DataFrame) -> DataFrame:
    """Final score of every member of every sorted-set key.

    A member's score is its newest ``ZADD`` (or 0 after the key's newest
    ``DEL``) plus every ``ZINCRBY`` after that point.
    """
    keyed = _keyed(commands)
    scope = _keys_of(keyed, ["ZADD", "ZINCRBY"])
    ops = (keyed.filter(F.col("c").isin("ZADD", "ZINCRBY") & (F.size("args") == 2)
                        & F.get(F.col("args"), 0).rlike(DECIMAL_PATTERN))
           .join(scope, ["db", "key"], "left_semi")
           .select("db", "key", F.get(F.col("args"), 1).alias("member"), _order().alias("o"),
                   (F.col("c") == "ZADD").alias("is_set"),
                   F.get(F.col("args"), 0).cast("double").alias("amount")))
    ops = ops.join(_last_del(keyed, scope), ["db", "key"], "left").filter(
        F.col("del_at").isNull() | (F.col("o") > F.col("del_at")))
    base = (ops.filter("is_set").groupBy("db", "key", "member")
            .agg(F.max(F.struct("o", "amount")).alias("b")))
    incs = ops.filter(~F.col("is_set")).join(base, ["db", "key", "member"], "left").filter(
        F.col("b").isNull() | (F.col("o") > F.col("b.o")))
    inc_sum = incs.groupBy("db", "key", "member").agg(F.sum("amount").alias("inc"))
    return (base.join(inc_sum, ["db", "key", "member"], "full")
            .select("db", "key", "member",
                    (F.coalesce(F.col("b.amount"), F.lit(0.0))
                     + F.coalesce(F.col("inc"), F.lit(0.0))).alias("score")))


def leaderboards(commands: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` members of every sorted set by score, ties by member."""
    scores = sorted_set_scores(commands)
    ranked = top_k(scores, ["db", "key"], [F.col("score").desc(), F.col("member").asc()], k,
                   salt=F.xxhash64("member"))
    return ranked.select("db", "key", "rank", "member", "score")


def _hour_bucket(ts: str = "ts") -> Column:
    return F.date_trunc("hour", ts)


def list_contents(commands: DataFrame) -> DataFrame:
    """Final elements of every list key, head first.

    After the key's last ``DEL`` the list is a queue fed at the head: element
    ``i`` in push order survives unless one of the first successful pops took
    it.  With ``X`` the running balance pushes minus pops (starting at 0),
    failed pops total ``max(0, -min X)``, so successful pops are attempts minus
    that.  Running sums are computed per (key, hour) and offset by the totals
    of earlier hours, so a hot queue is spread over many window partitions.
    """
    keyed = _keyed(commands)
    scope = _keys_of(keyed, ["LPUSH"])
    ops = (keyed.filter(F.col("c").isin("LPUSH", "RPOP"))
           .join(scope, ["db", "key"], "left_semi")
           .join(_last_del(keyed, scope), ["db", "key"], "left")
           .filter(F.col("del_at").isNull() | (_order() > F.col("del_at")))
           .select("db", "key", "ts", "seq", "c", "args", _hour_bucket().alias("b"))
           .withColumn("delta", F.when(F.col("c") == "LPUSH", F.size("args"))
                       .otherwise(F.lit(-1)).cast("bigint")))
    ops = materialize(ops)
    running = Window.partitionBy("db", "key", "b").orderBy("ts", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = ops.withColumn("x", F.sum("delta").over(running))
    buckets = local.groupBy("db", "key", "b").agg(
        F.sum("delta").alias("total"), F.min("x").alias("local_min"),
        F.count(F.when(F.col("c") == "RPOP", 1)).alias("pops"),
        F.sum(F.when(F.col("c") == "LPUSH", F.col("delta")).otherwise(F.lit(0))).alias("pushed"))
    earlier = Window.partitionBy("db", "key").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("offset", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
               .withColumn("push_offset", F.coalesce(F.sum("pushed").over(earlier), F.lit(0))))
    popped = (buckets.groupBy("db", "key")
              .agg(F.sum("pops").alias("attempts"),
                   F.least(F.min(F.col("offset") + F.col("local_min")), F.lit(0)).alias("min_x"),
                   F.sum("pushed").alias("n"))
              .select("db", "key", "n", (F.col("attempts") + F.col("min_x")).alias("n_popped")))
    pushed = (ops.filter(F.col("c") == "LPUSH")
              .select("db", "key", "b", "ts", "seq", F.posexplode("args").alias("i", "value")))
    w_push = Window.partitionBy("db", "key", "b").orderBy("ts", "seq", "i")
    indexed = (pushed.withColumn("local_idx", F.row_number().over(w_push) - 1)
               .join(buckets.select("db", "key", "b", "push_offset"), ["db", "key", "b"])
               .withColumn("idx", F.col("local_idx") + F.col("push_offset")))
    return (indexed.join(popped, ["db", "key"])
            .filter(F.col("idx") >= F.col("n_popped"))
            .select("db", "key", (F.col("n") - 1 - F.col("idx")).cast("bigint").alias("pos"),
                    "value"))


# ---------------------------------------------------------------------------
# Traffic profiles.

def hot_keys_daily(commands: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest keys of each day with their share of the day's traffic."""
    keyed = _keyed(commands).withColumn("day", F.to_date("ts"))
    counts = keyed.groupBy("day", "db", "key").agg(F.count("*").alias("n_cmds"))
    totals = keyed.groupBy("day").agg(F.count("*").alias("day_cmds"))
    ranked = top_k(counts, ["day"],
                   [F.col("n_cmds").desc(), F.col("db").asc(), F.col("key").asc()], k,
                   salt=F.xxhash64("db", "key"))
    return (ranked.join(totals, "day")
            .select("day", "rank", "db", "key", "n_cmds",
                    (F.col("n_cmds") / F.col("day_cmds")).alias("share")))


def heavy_hitters(commands: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Keys holding at least ``fraction`` of all keyed commands.

    Counts are exact: a map-side combined ``groupBy`` costs one row per key
    and task, and the total comes from a scalar subquery.
    """
    keyed = _keyed(commands)
    total = keyed.agg(F.count("*")).scalar()
    counts = keyed.groupBy("db", "key").agg(F.count("*").alias("est_count"))
    return counts.filter(F.col("est_count") >= total * F.lit(fraction))


def command_mix(commands: DataFrame) -> DataFrame:
    """Hourly command counts and sampled execution times per command name."""
    c = normalized(commands)
    return (c.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), F.col("c").alias("cmd"))
            .agg(F.count("*").alias("n_cmds"), F.count("dur_us").alias("n_timed"),
                 F.avg("dur_us").alias("avg_dur_us"), F.max("dur_us").alias("max_dur_us")))


def latency_percentiles(commands: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile execution time per command."""
    c = normalized(commands).filter(F.col("dur_us").isNotNull())
    q = F.percentile_approx("dur_us", [0.5, 0.99], accuracy)
    return (c.groupBy(F.col("c").alias("cmd"))
            .agg(F.count("*").alias("n_timed"), q.alias("q"))
            .select("cmd", "n_timed", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p99")))


def namespace_stats(commands: DataFrame) -> DataFrame:
    """Commands, keys, clients, writes and active period per db and namespace."""
    c = _keyed(commands)
    return (c.groupBy("db", F.col("ns").alias("namespace"))
            .agg(F.count("*").alias("n_cmds"), F.countDistinct("key").alias("n_keys"),
                 F.countDistinct("client").alias("n_clients"),
                 F.count(F.when(~F.col("c").isin(*READS), 1)).alias("n_writes"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def client_peak_minute(commands: DataFrame) -> DataFrame:
    """Busiest minute of each client connection."""
    per_minute = (commands.groupBy("client", F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.count("*").alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.unix_micros("minute")).alias("neg"),
                          F.col("minute")))
    return (per_minute.groupBy("client")
            .agg(best.alias("b"), F.sum("n").alias("n_cmds"),
                 F.count("*").alias("active_minutes"))
            .select("client", F.col("b.minute").alias("peak_minute"),
                    F.col("b.n").alias("peak_cmds"), "n_cmds", "active_minutes"))


def client_sessions(commands: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions of each client, split at idle periods of ``idle_minutes`` or more.

    Gaps are measured inside (client, hour) window partitions, and across
    hours from each hour's first and last command, so a client with most of
    the traffic is spread over many partitions.  A session is named by its
    first command's ts; since session starts only grow, each command's
    session is the greatest start at or before it.
    """
    idle_us = idle_minutes * 60 * MICROS_PER_SECOND
    rows = materialize(commands.select("client", "ts", "seq", "db", "key",
                                       _hour_bucket().alias("b")))
    w = Window.partitionBy("client", "b").orderBy("ts", "seq")
    local = rows.withColumn("prev", F.lag("ts").over(w))
    bounds = (rows.groupBy("client", "b").agg(F.max("ts").alias("last_ts"))
              .withColumn("prev_last", F.lag("last_ts").over(
                  Window.partitionBy("client").orderBy("b"))))
    prev = F.coalesce(F.col("prev"), F.col("prev_last"))
    flagged = (local.join(bounds.select("client", "b", "prev_last"), ["client", "b"])
               .withColumn("start_ts", F.when(
                   prev.isNull() | (F.unix_micros("ts") - F.unix_micros(prev) >= idle_us),
                   F.col("ts"))))
    flagged = materialize(flagged)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (flagged.groupBy("client", "b").agg(F.max("start_ts").alias("bucket_start"))
              .withColumn("carried", F.max("bucket_start").over(
                  Window.partitionBy("client").orderBy("b")
                  .rowsBetween(Window.unboundedPreceding, -1))))
    assigned = (flagged.withColumn("local_start", F.max("start_ts").over(running))
                .join(starts.select("client", "b", "carried"), ["client", "b"])
                .withColumn("session_start", F.coalesce("local_start", "carried")))
    pair = F.when(F.col("key").isNotNull(), F.struct("db", "key"))
    return (assigned.groupBy("client", "session_start")
            .agg(F.max("ts").alias("session_end"), F.count("*").alias("n_cmds"),
                 F.countDistinct(pair).alias("n_keys"))
            .select("client", "session_start", "session_end", "n_cmds", "n_keys"))


def distinct_keys_daily(commands: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per day and database (HyperLogLog++)."""
    c = _keyed(commands)
    return (c.groupBy(F.to_date("ts").alias("day"), "db")
            .agg(F.count("*").alias("n_cmds"),
                 F.approx_count_distinct("key", rsd).cast("double").alias("est_keys")))


# Fixed per-entry overheads (bytes) used by the memory estimate: a key entry,
# a hash field, a list element, a set member and a sorted-set member (which
# also stores an 8-byte score).
KEY_OVERHEAD, FIELD_OVERHEAD, ELEMENT_OVERHEAD, MEMBER_OVERHEAD, SCORE_BYTES = 48, 16, 16, 16, 8


def memory_estimate(commands: DataFrame) -> DataFrame:
    """Approximate bytes of the final keyspace per database and namespace.

    Sums UTF-8 lengths of keys and stored payloads from every type's replay,
    plus fixed per-entry overheads; a capacity-planning view of what a
    restart from the log would load.
    """
    blen = lambda c: F.octet_length(c).cast("bigint")
    strings = string_state(commands).select(
        "db", "key", F.lit("string").alias("type"), (blen("value")).alias("payload"),
        F.lit(1).cast("bigint").alias("entries"))
    hashes = hash_fields(commands).select(
        "db", "key", F.lit("hash").alias("type"),
        (blen("field") + blen("value") + FIELD_OVERHEAD).alias("payload"),
        F.lit(1).cast("bigint").alias("entries"))
    lists = list_contents(commands).select(
        "db", "key", F.lit("list").alias("type"), (blen("value") + ELEMENT_OVERHEAD).alias("payload"),
        F.lit(1).cast("bigint").alias("entries"))
    sets = set_members(commands).select(
        "db", "key", F.lit("set").alias("type"), (blen("member") + MEMBER_OVERHEAD).alias("payload"),
        F.lit(1).cast("bigint").alias("entries"))
    zsets = sorted_set_scores(commands).select(
        "db", "key", F.lit("zset").alias("type"),
        (blen("member") + MEMBER_OVERHEAD + SCORE_BYTES).alias("payload"),
        F.lit(1).cast("bigint").alias("entries"))
    per_key = (strings.unionByName(hashes).unionByName(lists).unionByName(sets).unionByName(zsets)
               .groupBy("db", "key", "type")
               .agg(F.sum("payload").alias("payload"), F.sum("entries").alias("entries")))
    return (per_key.groupBy("db", namespace(F.col("key")).alias("namespace"), "type")
            .agg(F.count("*").alias("n_keys"), F.sum("entries").alias("n_entries"),
                 (F.sum("payload") + F.sum(blen("key") + KEY_OVERHEAD)).alias("est_bytes")))


# ---------------------------------------------------------------------------
# Jobs over an export folder: each takes (spark, data_dir).

def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_commands")


def kv_aof_replay_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_state(_commands(spark, data_dir))


def write_string_state(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Replay the log and write the string state table."""
    string_state(_commands(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def kv_aof_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    return aof_rewrite(string_state(_commands(spark, data_dir)))


def write_rewritten_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the compacted command log (one SET per live key)."""
    kv_aof_rewrite(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def kv_keys_alive_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys_alive_hourly(_commands(spark, data_dir))


def kv_hash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return hash_fields(_commands(spark, data_dir))


def kv_list_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_contents(_commands(spark, data_dir))


def kv_set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return set_members(_commands(spark, data_dir))


def kv_leaderboard_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards(_commands(spark, data_dir))


def kv_cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return cache_hit_ratio(_commands(spark, data_dir))


def kv_error_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_commands(_commands(spark, data_dir))


def kv_hot_keys_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_keys_daily(_commands(spark, data_dir))


def kv_hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(_commands(spark, data_dir))


def kv_command_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return command_mix(_commands(spark, data_dir))


def kv_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency_percentiles(_commands(spark, data_dir))


def kv_namespace_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return namespace_stats(_commands(spark, data_dir))


def kv_client_peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_peak_minute(_commands(spark, data_dir))


def kv_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(_commands(spark, data_dir))


def kv_distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_keys_daily(_commands(spark, data_dir))


def kv_memory_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory_estimate(_commands(spark, data_dir))
