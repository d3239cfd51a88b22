"""Keyword search over posts and mood reports for search requests.

A request is accepted when its text has at least three characters and at least one token; its query is the set
of its tokens (sorted, distinct, joined by one space). A post matches a query when it is original and its token
set contains every query token; a request sees the matches created at or before its time, newest first, up to
its page size (default 100).

Scale design
------------
* Matching runs once per *distinct query*, not per request. Each query meets the posts on its rarest token only and
  its other tokens are tested on the same row (the query side is broadcast when its checked size allows).
* A query knows the times at which it was asked, so every match is counted at once for the first request that can see it.
  It is looked for among the few times around the match, so a match costs the same however often its query is asked.
  Only these counts leave the task, so what is shuffled and stored grows with the requests, however many posts match.
* The uncapped reports add up the counts of a query from request to request on one ordered time line.
* The capped search first counts by age how far back the newest ``page`` matches of a request lie, then takes only those.
  They are placed on the time line of their query, and each request fetches positions ``(m - page, m]`` through an
  equi-join on fixed-size position blocks, so it reads O(page + block) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscan.functions.calendar import date_label, hour_number, utc_day
from moodscan.functions.moods import MOODS, mood
from moodscan.functions.text import split_white_space, token_array
from moodscan.operators.mood import mass_columns, positive_percent, share_columns
from moodscan.operators.places import keyed_places, place_key
from moodscan.operators.posts import is_repost
from moodscan.operators.sizing import small_side
from moodscan.sources import store

DEFAULT_PAGE = 100
MIN_QUERY_CHARS = 3
POSITION_BLOCK = 128
RARITY_SAMPLE = 0.01


def query_guard(requests: DataFrame, *carried: str) -> DataFrame:
    """``(request_id, query_ok, tokens, page)`` for each request, then the ``carried`` columns of the request; tokens
    keep order and repeats."""
    tokens = F.coalesce(token_array(F.col("query_text")), F.array().cast("array<string>"))
    ok = (
        F.col("query_text").isNotNull()
        & (F.length("query_text") >= MIN_QUERY_CHARS)
        & (F.size(tokens) > 0)
    )
    return requests.select(
        "request_id",
        F.coalesce(ok, F.lit(False)).alias("query_ok"),
        tokens.alias("tokens"),
        F.coalesce(F.col("max_posts"), F.lit(DEFAULT_PAGE)).cast("int").alias("page"),
        *carried,
    )


def query_key(tokens: Column) -> Column:
    """A query as its sorted distinct tokens joined by one space."""
    return F.array_join(F.array_sort(F.array_distinct(tokens)), " ")


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests with their query key, time, page and excluded words."""
    return query_guard(requests, "requested_at", "query_text").filter("query_ok").select(
        "request_id",
        "requested_at",
        "page",
        "tokens",
        query_key(F.col("tokens")).alias("query"),
        F.coalesce(split_white_space(F.lower(F.col("query_text"))), F.array().cast("array<string>")).alias("words"),
    )


def original_token_sets(posts: DataFrame, *carried: str) -> DataFrame:
    """``(post_id, created_at, post_tokens)``: the distinct tokens of each original post, then its ``carried`` columns."""
    return posts.filter(~is_repost(F.col("is_repost"), F.col("content"))).select(
        "post_id", "created_at", F.array_distinct(token_array(F.col("content"))).alias("post_tokens"), *carried
    )


def _span(time: Column) -> Column:
    """Microseconds from a query's first time to ``time``."""
    return F.unix_micros(time) - F.unix_micros(F.get("times", F.lit(0)))


def _slice(time: Column) -> Column:
    """The slice that holds ``time``; the first and the last one also hold whatever is older or newer."""
    steps = F.call_function("div", _span(time), F.col("width"))
    return F.least(F.greatest(steps, F.lit(0)), F.size("times") - 1).cast("int")


def _slice_starts(queries: DataFrame) -> DataFrame:
    """``(query, starts)``: how many ``times`` of each query lie before each slice, and in all."""
    asked = queries.select("query", "times", "width", F.explode("times").alias("at")).select("query", _slice(F.col("at")).alias("slice"), F.lit(1).alias("n"))
    every = queries.select("query", F.explode(F.sequence(F.lit(0), F.size("times"))).alias("slice"), F.lit(0).alias("n"))
    counts = asked.unionByName(every).groupBy("query", "slice").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("query").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (F.sum("n").over(upto) - F.col("n")).cast("int").alias("before")
    starts = counts.select("query", "slice", before).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("slice", "before"))).alias("_starts"))
    return starts.select("query", F.transform("_starts", lambda start: start["before"]).alias("starts"))


def asked_queries(accepted: DataFrame, token_sets: DataFrame) -> DataFrame:
    """One row per accepted query, stored: its rarest ``token``, its ``others``, its ``times`` and its largest ``page``.

    ``times`` are the ascending times at which it was asked. The span between the first and the last is cut into as many
    slices of ``width`` microseconds, and ``starts`` counts the times before each slice. How often tokens occur is estimated
    from a hundredth of the posts. The estimate only chooses the token to join on; any choice gives the same matches. Ties go
    to the longest token.
    """
    queries = accepted.groupBy("query").agg(
        F.first(F.array_sort(F.array_distinct("tokens"))).alias("tokens"),
        F.array_sort(F.collect_set("requested_at")).alias("times"),
        F.max("page").alias("page"),
    )
    sample = token_sets.sample(fraction=RARITY_SAMPLE, seed=1)
    seen = sample.select(F.explode("post_tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("_seen"))
    each = queries.select("query", F.explode("tokens").alias("token")).join(seen, "token", "left")
    rank = F.struct(F.coalesce("_seen", F.lit(0)), -F.length("token"), "token")
    rarest = each.groupBy("query").agg(F.min_by("token", rank).alias("token"))
    queries = queries.withColumn("width", F.call_function("div", _span(F.get("times", F.size("times") - 1)), F.size("times")) + 1)
    asked = queries.join(rarest, "query").join(_slice_starts(queries), "query").select(
        "query",
        "token",
        F.array_remove("tokens", F.col("token")).alias("others"),
        "times",
        "width",
        "starts",
        "page",
    )
    return store.save(asked, store.new_run_dir(accepted.sparkSession, "queries"))


def match_queries(token_sets: DataFrame, queries: DataFrame) -> DataFrame:
    """The columns of ``token_sets`` and of ``queries`` for every post that holds all tokens of a query.

    Most posts with the rarest token of a query lack its next one. They are told by comparing hashes, which are numbers; texts
    are compared only where a hash is found.
    """
    second = F.get("others", F.lit(0))
    rest = (F.size("others") == 1) | (F.size(F.array_except("others", "post_tokens")) == 0)
    hashed = queries.withColumn("_second", F.when(second.isNotNull(), F.hash(second)))
    held = F.array_contains("_hashes", F.col("_second")) & F.array_contains("post_tokens", second) & rest
    return (
        token_sets.withColumn("_hashes", F.transform("post_tokens", lambda token: F.hash(token)))
        .select("*", F.explode("post_tokens").alias("token"))
        .join(small_side(hashed), "token")
        .filter(F.col("_second").isNull() | held)
        .drop("post_tokens", "token", "others", "_hashes", "_second")
    )


def seen_matches(token_sets: DataFrame, queries: DataFrame) -> DataFrame:
    """``match_queries`` with ``seen_at``, the time of the first request that can see the match.

    Matches that came after the last request of their query are left out. ``reach``, if ``queries`` have it, is that of the
    request.
    """
    by_time = {name: as_name for name, as_name in (("times", "seen_at"), ("reach", "reach")) if name in queries.columns}
    matches = match_queries(token_sets, queries).filter(F.col("created_at") <= F.get("times", F.size("times") - 1))
    at = _slice(F.col("created_at"))
    first, size = F.get("starts", at) + 1, F.get("starts", at + 1) - F.get("starts", at) + 1
    # Only the times of the match's slice and the next one leave the join: all times of a query may be very many.
    near = F.arrays_zip(*[F.slice(name, first, size).alias(as_name) for name, as_name in by_time.items()])
    others = [name for name in matches.columns if name not in (*by_time, "starts", "width")]
    later = F.filter("_near", lambda request: request["seen_at"] >= F.col("created_at"))
    return matches.select(*others, near.alias("_near")).select(*others, F.inline(F.slice(later, 1, 1)))


def running_totals(events: DataFrame, key: str, time_col: str, order: list[str], measures: list[str]) -> DataFrame:
    """Add ``cum_<m>``: the sum of each measure over events of the same key at or before each event.

    Events are ordered by ``time_col`` then ``order``. The total is the sum over earlier UTC hours, plus that over earlier
    seconds of the hour, plus a running sum inside the event's second, so no window over events ever holds more than
    one second of one key.

    The events are checkpointed first (to the shared checkpoint folder): the totals and the running sums both read
    them, and without the cut the work that produced them (token matching) would run twice.
    """
    store.shared_dir(events.sparkSession)
    timed = events.withColumns(
        {"_hour": hour_number(F.col(time_col)), "_second": F.unix_seconds(time_col)}
    ).checkpoint()
    inside = (
        Window.partitionBy(key, "_hour", "_second")
        .orderBy(time_col, *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = timed.select("*", *[F.sum(m).over(inside).alias(f"_r_{m}") for m in measures])
    seconds = timed.groupBy(key, "_hour", "_second").agg(*[F.sum(m).alias(m) for m in measures])
    hours = seconds.groupBy(key, "_hour").agg(*[F.sum(m).alias(m) for m in measures])

    def earlier(totals: DataFrame, within: list[str], step: str, prefix: str) -> DataFrame:
        before = Window.partitionBy(*within).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
        sums = [F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"{prefix}{m}") for m in measures]
        return totals.select(*within, step, *sums)

    offsets = earlier(seconds, [key, "_hour"], "_second", "_s_").join(earlier(hours, [key], "_hour", "_h_"), [key, "_hour"])
    return running.join(offsets, [key, "_hour", "_second"]).select(
        *events.columns,
        *[(F.col(f"_h_{m}") + F.col(f"_s_{m}") + F.col(f"_r_{m}")).alias(f"cum_{m}") for m in measures],
    )


def _timeline(matches: DataFrame, requests: DataFrame, match_measures: dict[str, Column]) -> DataFrame:
    """Matches (kind 0) and requests (kind 1) of each query on one time line; a request sorts after matches
    created at the same instant, so it sees them."""
    zero = {name: F.lit(0).cast(col_type) for name, col_type in _measure_types(match_measures).items()}
    m = matches.select(
        "query",
        F.col("created_at").alias("at"),
        F.lit(0).alias("kind"),
        F.col("post_id").alias("id"),
        F.lit(None).cast("int").alias("page"),
        *[col.alias(name) for name, col in match_measures.items()],
    )
    r = requests.select(
        "query",
        F.col("requested_at").alias("at"),
        F.lit(1).alias("kind"),
        F.col("request_id").alias("id"),
        "page",
        *[zero[name].alias(name) for name in match_measures],
    )
    return m.unionByName(r)


def _measure_types(measures: dict[str, Column]) -> dict[str, str]:
    return {name: ("bigint" if name.startswith("n_") else "double") for name in measures}


def search_hits(posts: DataFrame, requests: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """``(request_id, rank, post_id, created_at)``: each accepted request's newest ``page`` matches."""
    return newest_matches(original_token_sets(posts), accepted_requests(requests), block)


def _age() -> Column:
    """How long before ``seen_at`` a match was written, in steps that grow by a fifth."""
    return F.floor(F.log2(F.unix_micros("seen_at") - F.unix_micros("created_at") + 1) * 4).cast("int")


def with_reach(token_sets: DataFrame, queries: DataFrame) -> DataFrame:
    """``queries`` with ``reach``: for each of its times, the age up to which ``page`` new matches are found, else NULL.

    A match that an earlier request saw is not new, so no request needs an older one than these.
    """
    slot = ["query", "page", "seen_at"]
    ages = seen_matches(token_sets, queries).groupBy(*slot, _age().alias("age")).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*slot).orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = ages.withColumn("_upto", F.sum("_n").over(newer)).filter(F.col("_upto") >= F.col("page"))
    reached = enough.groupBy("query", "seen_at").agg(F.min("age").alias("age"))
    slots = queries.select("query", F.explode("times").alias("seen_at")).join(reached, ["query", "seen_at"], "left")
    ages_of = slots.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("seen_at", "age"))).alias("_slots"))
    return queries.join(ages_of.select("query", F.transform("_slots", lambda slot: slot["age"]).alias("reach")), "query")


def newest_matches(token_sets: DataFrame, accepted: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """``search_hits`` from the token sets of posts (``post_id``, ``created_at``, ``post_tokens``)."""
    accepted = accepted.filter("page > 0")
    token_sets = store.save(token_sets, store.new_run_dir(accepted.sparkSession, "token-sets"))
    queries = with_reach(token_sets, asked_queries(accepted, token_sets))
    queries = store.save(queries, store.new_run_dir(accepted.sparkSession, "reach"))
    matches = seen_matches(token_sets, queries).filter(F.col("reach").isNull() | (_age() <= F.col("reach")))
    line = running_totals(
        _timeline(matches, accepted, {"n_match": F.lit(1).cast("bigint")}),
        "query",
        "at",
        ["kind", "id"],
        ["n_match"],
    ).checkpoint()  # both sides below read it; a reliable checkpoint computes it once and cuts the lineage
    positioned = line.filter(F.col("kind") == 0).select(
        "query",
        F.col("id").alias("post_id"),
        F.col("at").alias("created_at"),
        F.col("cum_n_match").alias("pos"),
        F.floor((F.col("cum_n_match") - 1) / block).alias("block"),
    )
    seen = F.col("cum_n_match")
    low = F.greatest(seen - F.col("page"), F.lit(0))
    wanted = (
        line.filter((F.col("kind") == 1) & (F.col("page") > 0) & (seen > 0))
        .select(
            "query",
            F.col("id").alias("request_id"),
            seen.alias("seen"),
            low.alias("low"),
            F.explode(F.sequence(F.floor(low / block), F.floor((seen - 1) / block))).alias("block"),
        )
    )
    return (
        wanted.join(positioned, ["query", "block"])
        .filter((F.col("pos") > F.col("low")) & (F.col("pos") <= F.col("seen")))
        .select(
            "request_id",
            (F.col("seen") - F.col("pos") + 1).cast("int").alias("rank"),
            "post_id",
            "created_at",
        )
    )


def search_posts(posts: DataFrame, requests: DataFrame) -> DataFrame:
    """Search result rows with the post's date label."""
    return search_hits(posts, requests).withColumn("date_label", date_label(F.col("created_at")))


def _request_summary(requests: DataFrame, per_request: DataFrame) -> DataFrame:
    """Join per-request hit totals to every request; rejected ones get zeros, empty valid ones NULL shares."""
    guard = query_guard(requests).select("request_id", "query_ok")
    joined = guard.join(per_request, "request_id", "left")
    ok = F.col("query_ok")
    masses = {name: F.coalesce(F.col(name), F.lit(0.0)) for name in MOODS}
    total = masses["excited"] + masses["happy"] + masses["upset"] + masses["angry"]
    share = {name: F.try_divide(masses[name], F.nullif(total, F.lit(0.0))) for name in MOODS}
    percent = F.try_divide((masses["excited"] + masses["happy"]) * 100.0, F.nullif(total, F.lit(0.0)))
    return joined.select(
        "request_id",
        "query_ok",
        F.when(ok, F.coalesce("n_hits", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_hits"),
        F.when(ok, F.coalesce("n_scored", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_scored"),
        *[F.when(ok, share[name]).otherwise(F.lit(0.0)).alias(name) for name in MOODS],
        F.when(ok, percent).otherwise(F.lit(0.0)).alias("positive_percent"),
    )


def report_rows(hits: DataFrame, scored: DataFrame) -> DataFrame:
    """Detail rows: each scored hit with rank, date label, original text, polarity and mood."""
    return hits.select("request_id", "rank", "post_id").join(
        scored.select("post_id", "date_label", "content", "polarity"), "post_id"
    ).select(
        "request_id", "rank", "post_id", "date_label", "content", "polarity", mood(F.col("polarity")).alias("mood")
    )


def sentiment_report(requests: DataFrame, hits: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per request: hits, scored hits, four mood shares and the positive percentage."""
    per_request = (
        hits.select("request_id", "post_id")
        .join(polarity.select("post_id", "polarity"), "post_id", "left")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_hits"), F.count("polarity").alias("n_scored"), *mass_columns())
    )
    return _request_summary(requests, per_request)


def with_polarity(posts: DataFrame, polarity: DataFrame) -> DataFrame:
    """Posts with their ``polarity``, NULL where they have none."""
    return posts.join(polarity.select("post_id", "polarity"), "post_id", "left")


def visible_totals(matches: DataFrame, *keys: str) -> DataFrame:
    """Totals of the ``seen_matches`` of each key that share the first request that sees them."""
    return matches.groupBy(*keys, "seen_at").agg(
        F.count(F.lit(1)).alias("n_hits"), F.count("polarity").alias("n_scored"), *mass_columns()
    )


def totals_at_requests(totals: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, query, n_hits, n_scored, excited..angry)``: the ``visible_totals`` that each request can see, summed."""
    measures = ["n_hits", "n_scored", *MOODS]
    matches = totals.select("query", F.col("seen_at").alias("created_at"), F.lit(0).cast("bigint").alias("post_id"), *measures)
    line = running_totals(_timeline(matches, requests, {name: F.col(name) for name in measures}), "query", "at", ["kind", "id"], measures)
    return line.filter(F.col("kind") == 1).select(
        F.col("id").alias("request_id"), "query", *[F.col(f"cum_{name}").alias(name) for name in measures]
    )


def uncapped_report(posts: DataFrame, requests: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per request: the same summary over *all* matches up to the request time, read from running sums."""
    accepted = accepted_requests(requests)
    queries = asked_queries(accepted, original_token_sets(posts))
    token_sets = original_token_sets(with_polarity(posts, polarity), "polarity")
    totals = visible_totals(seen_matches(token_sets, queries), "query")
    return _request_summary(requests, totals_at_requests(totals, accepted).drop("query"))


def place_report(posts: DataFrame, requests: DataFrame, places: DataFrame, polarity: DataFrame) -> DataFrame:
    """The uncapped report of each request for every place that has a hit; hits without a known place share a NULL one.

    The running sums are kept for each query and place. A request enters only the time lines of places where its query
    has matches, so there are about as many entries as rows in the report.
    """
    accepted = accepted_requests(requests)
    spellings = small_side(keyed_places(places).select("place_key", F.col("name").alias("known_place")).distinct())
    located = with_polarity(posts, polarity).withColumn("place_key", place_key(F.col("place"))).join(spellings, "place_key", "left")
    queries = asked_queries(accepted, original_token_sets(posts))
    found = seen_matches(original_token_sets(located, "polarity", "known_place"), queries)
    totals = visible_totals(found, "query", "known_place").withColumn("query", F.struct("query", F.col("known_place").alias("place")))
    totals = store.save(totals.drop("known_place"), store.new_run_dir(posts.sparkSession, "located"))
    pairs = totals.select(F.col("query.query").alias("_words"), F.col("query").alias("_pair")).distinct()
    asked = accepted.join(small_side(pairs), F.col("query") == F.col("_words")).select(
        "request_id", "requested_at", "page", F.col("_pair").alias("query")
    )
    report = totals_at_requests(totals, asked).filter("n_hits > 0")
    return report.select("request_id", "query.place", "n_hits", "n_scored", *share_columns(), positive_percent())


def score_hits_excluding(hits: DataFrame, requests: DataFrame, term_scores: DataFrame) -> DataFrame:
    """Per (request, hit): polarity without occurrences whose term is one of the request's own words."""
    words = accepted_requests(requests).select("request_id", "words")
    return (
        hits.select("request_id", "post_id")
        .join(small_side(words), "request_id")
        .join(term_scores.select("post_id", "term", "score"), "post_id")
        .filter(~F.array_contains(F.col("words"), F.col("term")))
        .groupBy("request_id", "post_id")
        .agg(F.sum("score").alias("polarity"))
    )


def keyword_masses_daily(posts: DataFrame, requests: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per distinct accepted query and UTC day: scored matching posts and their mood masses (no time bound)."""
    queries = asked_queries(accepted_requests(requests), original_token_sets(posts)).select("query", "token", "others")
    scored = with_polarity(posts, polarity).filter(F.col("polarity").isNotNull())
    return match_queries(original_token_sets(scored, "polarity"), queries).groupBy("query", utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"), *mass_columns()
    )


def keyword_mood_daily(posts: DataFrame, requests: DataFrame, polarity: DataFrame) -> DataFrame:
    """Per distinct accepted query and UTC day: scored matching posts and their mood shares (no time bound)."""
    return keyword_masses_daily(posts, requests, polarity).select("query", "day", "n_scored", *share_columns())


def keyword_mood_alerts(
    posts: DataFrame, requests: DataFrame, polarity: DataFrame, days: int = 7, min_posts: int = 10, min_change: float = 20.0
) -> DataFrame:
    """Days on which a query's positive percentage differs by ``min_change`` points from that of the ``days`` before.

    Both sides need ``min_posts`` scored matches and some mass. The days before are calendar days, taken together; those
    without matches add nothing. The sums run over one row per day, however many posts match.
    """
    before = Window.partitionBy("query").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    daily = keyword_masses_daily(posts, requests, polarity)
    earlier = {f"before_{name}": F.sum(name).over(before) for name in ("n_scored", *MOODS)}
    compared = daily.select("*", *[total.alias(name) for name, total in earlier.items()]).select(
        "query",
        "day",
        "n_scored",
        F.col("before_n_scored").alias("n_before"),
        positive_percent(),
        positive_percent("before_").alias("usual_percent"),
    )
    change = F.col("positive_percent") - F.col("usual_percent")
    return compared.withColumn("change", change).filter(
        (F.col("n_scored") >= min_posts) & (F.col("n_before") >= min_posts) & (F.abs("change") >= min_change - 1e-6)
    )


def request_stats(requests: DataFrame) -> DataFrame:
    """Daily load: requests, rejected requests, distinct sessions and the most asked accepted query."""
    guarded = query_guard(requests, "requested_at", "session_id")
    day = utc_day(F.col("requested_at")).alias("day")
    totals = guarded.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(~F.col("query_ok"), 1)).alias("n_rejected"),
        F.count_distinct("session_id").alias("n_sessions"),
    )
    per_query = (
        guarded.filter("query_ok")
        .groupBy(day, query_key(F.col("tokens")).alias("query"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_query.groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "query")).alias("_t"))
    return totals.join(top, "day", "left").select(
        "day",
        "n_requests",
        "n_rejected",
        "n_sessions",
        F.col("_t.query").alias("top_query"),
        (-F.col("_t.neg_n")).alias("top_query_n"),
    )
