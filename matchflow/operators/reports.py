"""Post-match reports: facts, prompts, reply validation and escaped HTML documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import capitalize_first, html_escape

REQUIRED_STRINGS = ["match_title", "final_score", "match_date", "competition", "season", "match_summary",
                    "final_thoughts"]
PERIOD_STRINGS = ["period", "key_stats", "commentary"]
EVENT_STRINGS = ["event_type", "team_name", "commentary"]
EVENT_INTEGERS = ["minute", "half"]
EVENT_OPTIONAL = ["player_name", "related_player_name"]


def report_key(match_id: Column) -> Column:
    return F.concat(F.lit("reports/match_"), match_id.cast("string"), F.lit("_report.html"))


def final_stats(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Closing shots and possession of each seeded match; 0, 0 and 50 when it has no stats row."""
    last = stats.groupBy("match_id").agg(
        F.max_by(F.struct("shots_home", "shots_away", "possession_home"),
                 F.struct("match_minute", "half", "snapshot_ts")).alias("last")
    )
    has = F.col("last").isNotNull()
    joined = catalog.select("match_id").join(last, "match_id", "left")
    possession = F.when(has, F.col("last.possession_home")).otherwise(F.lit(50))
    return joined.select(
        "match_id",
        F.when(has, F.col("last.shots_home")).otherwise(F.lit(0)).cast("int").alias("shots_home"),
        F.when(has, F.col("last.shots_away")).otherwise(F.lit(0)).cast("int").alias("shots_away"),
        possession.cast("int").alias("possession_home"),
        (F.lit(100) - possession).cast("int").alias("possession_away"),
    )


def final_score(catalog: DataFrame, goals: DataFrame) -> DataFrame:
    totals = goals.groupBy("match_id").agg(F.sum("goals_home").alias("h"), F.sum("goals_away").alias("a"))
    return catalog.select("match_id").join(totals, "match_id", "left").select(
        "match_id",
        F.coalesce("h", F.lit(0)).cast("bigint").alias("score_home"),
        F.coalesce("a", F.lit(0)).cast("bigint").alias("score_away"),
    )


def match_results(catalog: DataFrame, lifecycle: DataFrame, score: DataFrame) -> DataFrame:
    finished = lifecycle.where(F.col("finished_at").isNotNull()).select("match_id")
    outcome = (
        F.when(F.col("score_home") > F.col("score_away"), F.lit("home"))
        .when(F.col("score_home") < F.col("score_away"), F.lit("away"))
        .otherwise(F.lit("draw"))
    )
    return catalog.join(finished, "match_id", "left_semi").join(score, "match_id").select(
        "match_id", "match_date", "competition_name", "season_name", "home_team", "away_team",
        "score_home", "score_away", outcome.alias("outcome"),
    )


def report_facts(results: DataFrame, closing: DataFrame, stats: DataFrame, key_events: DataFrame) -> DataFrame:
    """Everything a report needs, one row per finished match.

    Child lists are aggregated per match (bounded: one match's polls and events) before joining.
    """
    rows = stats.groupBy("match_id").agg(
        F.count("*").alias("n_stats"),
        F.array_sort(F.collect_list(F.struct(
            "match_minute", "half", "snapshot_ts", "shots_home", "shots_away", "possession_home", "attacks_home",
            "attacks_away", "corners_home", "corners_away", "fouls_home", "fouls_away",
        ))).alias("stat_rows"),
    )
    events = key_events.groupBy("match_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "match_minute", "half", "event_type", "team_name", "player_name")))
        .alias("event_rows")
    )
    joined = (
        results.join(closing.select("match_id", "shots_home", "shots_away", "possession_home"), "match_id", "left")
        .join(rows, "match_id", "left")
        .join(events, "match_id", "left")
    )
    minutes = F.array_join(F.transform(F.coalesce("stat_rows", F.array()), lambda r: r["match_minute"].cast("string")), ",")
    event_text = F.array_join(
        F.transform(
            F.coalesce("event_rows", F.array()),
            lambda e: F.concat_ws(" ", e["match_minute"].cast("string"), e["event_type"],
                                  F.coalesce(e["player_name"], F.lit(""))),
        ),
        "; ",
    )
    return joined.select(
        "match_id", "home_team", "away_team", "match_date", "competition_name", "season_name",
        "shots_home", "shots_away", "possession_home", "score_home", "score_away",
        F.coalesce("n_stats", F.lit(0)).cast("bigint").alias("n_stats"),
        minutes.alias("minutes"), event_text.alias("events"), "stat_rows", "event_rows",
    )


def facts_of(facts: DataFrame, catalog: DataFrame, match_ids: list[int]) -> DataFrame:
    """The facts of the matches asked for. An id that the catalogue lacks is an error; an unfinished match has no row."""
    asked = facts.sparkSession.createDataFrame([(i,) for i in match_ids], "match_id bigint")
    unknown = sorted(r.match_id for r in asked.join(catalog, "match_id", "left_anti").distinct().collect())
    if unknown:
        raise ValueError(f"no such match: {', '.join(map(str, unknown))}")
    return facts.join(asked, "match_id", "left_semi")


def report_prompts(facts: DataFrame) -> DataFrame:
    """The instruction text for the text model, built per match from its facts."""
    def stat_line(r: Column) -> Column:
        return F.format_string(
            "Minute %s (half %s): shots %s-%s, possession %s%%, attacks %s-%s, corners %s-%s, fouls %s-%s",
            r["match_minute"], r["half"], r["shots_home"], r["shots_away"], r["possession_home"],
            r["attacks_home"], r["attacks_away"], r["corners_home"], r["corners_away"], r["fouls_home"],
            r["fouls_away"],
        )

    def event_line(e: Column) -> Column:
        return F.format_string(
            "- %s' (half %s) %s by %s for %s", e["match_minute"], e["half"], e["event_type"],
            F.coalesce(e["player_name"], F.lit("unknown player")), e["team_name"],
        )

    stat_rows = F.coalesce(F.col("stat_rows"), F.array())
    event_rows = F.coalesce(F.col("event_rows"), F.array())
    stats_block = F.when(F.size(stat_rows) > 0, F.array_join(F.transform(stat_rows, stat_line), "\n")).otherwise(
        F.lit("No detailed minute-by-minute statistics are available for this match.")
    )
    events_block = F.when(F.size(event_rows) > 0, F.array_join(F.transform(event_rows, event_line), "\n")).otherwise(
        F.lit("No key events were recorded.")
    )
    prompt = F.concat(
        F.lit("Write a football match report.\n\nMatch: "), F.col("home_team"), F.lit(" vs "), F.col("away_team"),
        F.lit("\nDate: "), F.date_format("match_date", "yyyy-MM-dd"),
        F.lit("\nCompetition: "), F.col("competition_name"), F.lit("\nSeason: "), F.col("season_name"),
        F.lit("\n\nClosing statistics:\n"),
        F.format_string("%s shots: %s, possession: %s%%\n", F.col("home_team"), F.col("shots_home"),
                        F.col("possession_home")),
        F.format_string("%s shots: %s, possession: %s%%\n", F.col("away_team"), F.col("shots_away"),
                        F.lit(100) - F.col("possession_home")),
        F.lit("\nMinute by minute:\n"), stats_block,
        F.lit("\n\nKey events:\n"), events_block,
        F.lit("\n\nReply with a JSON object holding: a match title, a match summary, an analysis of each period "
              "with its key statistics, a commentary for each key event, and final thoughts."),
    )
    return facts.select("match_id", prompt.alias("prompt"))


def _is_type(value: Column, *types: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin(list(types)), F.lit(False))


def _is_integer(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return F.coalesce((schema == F.lit("BIGINT")) | schema.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def _field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def parse_reports(replies: DataFrame) -> DataFrame:
    """Validate each reply: the text tried is ``content``, or ``refusal`` when content is not a JSON object."""
    def as_object(text: Column) -> Column:
        v = F.try_parse_json(text)
        return F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False)), v)

    v = F.coalesce(as_object(F.col("content")), as_object(F.col("refusal")))
    periods = F.try_variant_get(v, "$.period_summaries", "array<variant>")
    events = F.try_variant_get(v, "$.key_events", "array<variant>")
    checks = [_is_type(_field(v, k), "STRING") for k in REQUIRED_STRINGS]
    checks.append(F.coalesce(F.forall(periods, lambda p: F.coalesce(
        F.schema_of_variant(p).startswith("OBJECT<"), F.lit(False))
        & _all([_is_type(_field(p, k), "STRING") for k in PERIOD_STRINGS])), F.lit(False)))
    checks.append(F.coalesce(F.forall(events, lambda e: F.coalesce(
        F.schema_of_variant(e).startswith("OBJECT<"), F.lit(False))
        & _all([_is_type(_field(e, k), "STRING") for k in EVENT_STRINGS])
        & _all([_is_integer(_field(e, k)) for k in EVENT_INTEGERS])
        & _all([_field(e, k).isNull() | _is_type(_field(e, k), "STRING", "VOID") for k in EVENT_OPTIONAL])),
        F.lit(False)))
    schema_ok = _all(checks)
    error = F.when(v.isNull(), F.lit("invalid_json")).when(~schema_ok, F.lit("schema"))
    return replies.select(
        "reply_id", "match_id", "requested_at",
        error.isNull().alias("valid"), error.alias("error"),
        F.try_variant_get(v, "$.match_title", "string").alias("match_title"),
        F.size(events).alias("n_key_events"),
        v.alias("report"),
    )


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def chosen_replies(parsed: DataFrame) -> DataFrame:
    """Per match, the valid reply requested last (a retried match may have several)."""
    return parsed.where("valid").groupBy("match_id").agg(
        F.max_by(F.struct("reply_id", "report"), F.struct("requested_at", "reply_id")).alias("chosen")
    ).select("match_id", F.col("chosen.report").alias("report"))


def _text(v: Column, path: str) -> Column:
    return html_escape(F.coalesce(F.try_variant_get(v, path, "string"), F.lit("")))


def report_html(facts: DataFrame, chosen: DataFrame, generated_at: str) -> DataFrame:
    """One escaped HTML document per finished match, from its chosen reply or from facts alone.

    The score always comes from the stored goal events, never from the reply. Every piece of text
    is escaped, so a reply cannot inject markup or a script element.
    """
    joined = facts.join(chosen, "match_id", "left")
    v = F.col("report")
    score = F.concat(F.col("score_home").cast("string"), F.lit(" - "), F.col("score_away").cast("string"))
    home, away = html_escape(F.col("home_team")), html_escape(F.col("away_team"))
    title = F.when(v.isNotNull(), _text(v, "$.match_title")).otherwise(F.concat(home, F.lit(" vs "), away))
    header = F.concat(
        F.lit("<header><h1>"), title, F.lit("</h1><p class=\"teams\">"), home, F.lit(" vs "), away,
        F.lit("</p><p class=\"score\">"), score, F.lit("</p><p class=\"meta\">"),
        html_escape(F.coalesce(F.col("competition_name"), F.lit(""))), F.lit(" · "),
        html_escape(F.coalesce(F.col("season_name"), F.lit(""))), F.lit(" · "),
        F.date_format("match_date", "yyyy-MM-dd"), F.lit("</p></header>"),
    )
    periods = F.coalesce(F.try_variant_get(v, "$.period_summaries", "array<variant>"), F.array())
    period_blocks = F.array_join(F.transform(periods, lambda p: F.concat(
        F.lit("<section class=\"period\"><h2>"), _text(p, "$.period"), F.lit("</h2><p class=\"stats\">"),
        _text(p, "$.key_stats"), F.lit("</p><p>"), _text(p, "$.commentary"), F.lit("</p></section>"))), "")
    key_events = F.coalesce(F.try_variant_get(v, "$.key_events", "array<variant>"), F.array())

    def players(first: Column, second: Column) -> Column:
        return F.concat(
            F.when(first.isNotNull(), F.concat(F.lit(" <span class=\"player\">"), html_escape(first), F.lit("</span>")))
            .otherwise(F.lit("")),
            F.when(second.isNotNull(), F.concat(F.lit(" <span class=\"related\">("), html_escape(second),
                                                F.lit(")</span>"))).otherwise(F.lit("")),
        )

    reply_events = F.array_join(F.transform(key_events, lambda e: F.concat(
        F.lit("<div class=\"event\"><span class=\"when\">"),
        F.coalesce(F.try_variant_get(e, "$.minute", "string"), F.lit("")), F.lit("' H"),
        F.coalesce(F.try_variant_get(e, "$.half", "string"), F.lit("")), F.lit("</span> <strong>"),
        html_escape(capitalize_first(F.coalesce(F.try_variant_get(e, "$.event_type", "string"), F.lit("")))),
        F.lit("</strong>"),
        players(F.try_variant_get(e, "$.player_name", "string"), F.try_variant_get(e, "$.related_player_name", "string")),
        F.lit(" <span class=\"team\">"), _text(e, "$.team_name"), F.lit("</span><p>"), _text(e, "$.commentary"),
        F.lit("</p></div>"))), "")
    fact_events = F.array_join(F.transform(F.coalesce(F.col("event_rows"), F.array()), lambda e: F.concat(
        F.lit("<div class=\"event\"><span class=\"when\">"), e["match_minute"].cast("string"), F.lit("' H"),
        e["half"].cast("string"), F.lit("</span> <strong>"), html_escape(capitalize_first(e["event_type"])),
        F.lit("</strong>"), players(e["player_name"], F.lit(None).cast("string")),
        F.lit(" <span class=\"team\">"), html_escape(F.coalesce(e["team_name"], F.lit(""))), F.lit("</span></div>"))),
        "")
    footer = F.concat(F.lit("<footer>Generated "), html_escape(F.lit(generated_at)), F.lit(" UTC</footer>"))
    body = F.when(v.isNotNull(), F.concat(
        header,
        F.lit("<section class=\"summary\"><p>"), _text(v, "$.match_summary"), F.lit("</p></section>"),
        period_blocks,
        F.lit("<section class=\"events\"><h2>Key events</h2>"), reply_events, F.lit("</section>"),
        F.lit("<section class=\"closing\"><p>"), _text(v, "$.final_thoughts"), F.lit("</p></section>"),
    )).otherwise(F.concat(
        header, F.lit("<section class=\"events\"><h2>Key events</h2>"), fact_events, F.lit("</section>"),
    ))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>"), home, F.lit(" vs "), away,
        F.lit("</title></head><body>"), body, footer, F.lit("</body></html>"),
    )
    return joined.select(
        "match_id", report_key(F.col("match_id")).alias("report_key"),
        F.when(v.isNotNull(), F.lit("reply")).otherwise(F.lit("facts_only")).alias("source"),
        "score_home", "score_away", html.alias("html"),
    )


def team_form(results: DataFrame) -> DataFrame:
    """Per team, competition and season: finished matches, wins, draws, losses, goals for and against.

    Each finished match contributes one row per side (home and away), then one aggregation by team.
    """
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("score_home").alias("goals_for"),
                 F.col("score_away").alias("goals_against")),
        F.struct(F.col("away_team").alias("team"), F.col("score_away").alias("goals_for"),
                 F.col("score_home").alias("goals_against")),
    )
    rows = results.select("season_name", "competition_name", F.inline(sides))
    return rows.groupBy("season_name", "competition_name", "team").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).alias("wins"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).alias("draws"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).alias("losses"),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
    )
