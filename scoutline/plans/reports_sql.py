"""DuckDB statements that state what the quality, summary and statistics jobs
return; the tests compare the Spark jobs with them over the same tables."""

from __future__ import annotations

from scoutline.plans.exploration_sql import EXPLORATION, curated_ctes

ALL_COLUMNS = (
    "year, rodada_id, atleta_id, apelido, clube_id, posicao_id, status_id, pontos_num, preco_num, "
    "variacao_num, media_num, jogos_num, entrou_em_campo"
)


def _clean(c: str) -> str:
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {c} END"


def _is_nan(c: str) -> str:
    return f"coalesce(lower(CAST({c} AS VARCHAR)) LIKE '%nan%', false)"


DUPLICATE_ROUND_ROWS_SQL = f"""
SELECT {ALL_COLUMNS}, count(*) AS copies FROM player_rounds GROUP BY ALL HAVING count(*) >= 2"""

DEDUP_ROUND_ROWS_SQL = f"SELECT DISTINCT {ALL_COLUMNS} FROM player_rounds"

CONFLICTING_ROUND_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT {ALL_COLUMNS} FROM player_rounds WHERE atleta_id IS NOT NULL AND rodada_id IS NOT NULL)
SELECT atleta_id, year, rodada_id, count(*) AS versions,
       min({_clean('pontos_num')}) AS min_pontos, max({_clean('pontos_num')}) AS max_pontos
FROM d GROUP BY atleta_id, year, rodada_id HAVING count(*) >= 2"""

ROUND_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {ALL_COLUMNS}, count(*) AS copies FROM player_rounds GROUP BY ALL)
SELECT year, rodada_id, sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS extra_copies,
  sum(CASE WHEN atleta_id IS NULL THEN copies ELSE 0 END)::BIGINT AS null_atleta,
  sum(CASE WHEN apelido IS NULL THEN copies ELSE 0 END)::BIGINT AS null_apelido,
  sum(CASE WHEN clube_id IS NULL THEN copies ELSE 0 END)::BIGINT AS null_clube,
  sum(CASE WHEN entrou_em_campo IS NULL THEN copies ELSE 0 END)::BIGINT AS null_flag,
  sum(CASE WHEN preco_num IS NULL OR variacao_num IS NULL OR {_is_nan('preco_num')} OR {_is_nan('variacao_num')}
      THEN copies ELSE 0 END)::BIGINT AS missing_price,
  sum(CASE WHEN preco_num - variacao_num = 0 AND NOT {_is_nan('preco_num')} AND NOT {_is_nan('variacao_num')}
      THEN copies ELSE 0 END)::BIGINT AS zero_opening,
  sum(CASE WHEN posicao_id IS NULL OR posicao_id NOT BETWEEN 1 AND 6 THEN copies ELSE 0 END)::BIGINT AS bad_position
FROM d GROUP BY year, rodada_id"""

CLUB_SEASON_SUMMARY_SQL = f"""
WITH g AS (
  SELECT year, clube_id, count(*) AS rows, count(DISTINCT atleta_id) AS players,
         count(*) FILTER (WHERE entrou_em_campo) AS played_rows,
         sum({_clean('pontos_num')}) FILTER (WHERE entrou_em_campo) AS points,
         avg({_clean('pontos_num')}) FILTER (WHERE entrou_em_campo) AS mean_points,
         avg({_clean('preco_num')}) AS mean_price
  FROM player_rounds GROUP BY year, clube_id
)
SELECT g.year, g.clube_id, d.nome, g.rows, g.players, g.played_rows, g.points, g.mean_points, g.mean_price
FROM g LEFT JOIN club_directory d ON d.clube_id = g.clube_id"""

PLAYER_CAREER_SUMMARY_SQL = f"""
SELECT atleta_id, min(year) AS first_season, max(year) AS last_season, count(DISTINCT year) AS seasons,
       count(*) AS rows, count(*) FILTER (WHERE entrou_em_campo) AS played_rows,
       sum({_clean('pontos_num')}) FILTER (WHERE entrou_em_campo) AS total_points,
       count(DISTINCT clube_id) AS clubs,
       (SELECT p2.apelido FROM player_rounds p2
        WHERE p2.atleta_id = p.atleta_id AND p2.apelido IS NOT NULL AND p2.rodada_id IS NOT NULL
        ORDER BY p2.year DESC, p2.rodada_id DESC, p2.apelido ASC LIMIT 1) AS last_apelido
FROM player_rounds p WHERE atleta_id IS NOT NULL GROUP BY atleta_id"""

CLUB_TRANSFERS_SQL = """
WITH r AS (
  SELECT atleta_id, year, clube_id,
         row_number() OVER (PARTITION BY atleta_id, year ORDER BY rodada_id DESC, clube_id ASC) AS k
  FROM player_rounds WHERE atleta_id IS NOT NULL AND rodada_id IS NOT NULL AND clube_id IS NOT NULL
), c AS (SELECT atleta_id, year, clube_id FROM r WHERE k = 1)
SELECT b.atleta_id, b.year, a.clube_id AS from_clube_id, b.clube_id AS to_clube_id
FROM c b JOIN c a ON a.atleta_id = b.atleta_id AND a.year = b.year - 1
WHERE a.clube_id <> b.clube_id"""

POSITION_ROUND_MEANS_SQL = f"""
SELECT year, rodada_id, posicao_id, count(*) AS rows, avg({_clean('pontos_num')}) AS mean_points,
       avg({_clean('preco_num')} - {_clean('variacao_num')}) AS mean_opening,
       avg({_clean('variacao_num')}) AS mean_change
FROM player_rounds WHERE entrou_em_campo GROUP BY year, rodada_id, posicao_id"""

ROUND_TOP_SCORERS_SQL = """
WITH s AS (
  SELECT DISTINCT year, rodada_id, atleta_id, pontos_num FROM player_rounds
  WHERE entrou_em_campo AND atleta_id IS NOT NULL AND rodada_id IS NOT NULL AND pontos_num IS NOT NULL
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY year, rodada_id ORDER BY pontos_num DESC) AS INT) AS rank FROM s
)
SELECT * FROM r WHERE rank <= 5"""

ROLLING_FORM_SQL = """
WITH p AS (
  SELECT atleta_id, year, rodada_id, avg(pontos_num) AS round_points FROM player_rounds
  WHERE entrou_em_campo AND atleta_id IS NOT NULL AND rodada_id IS NOT NULL AND pontos_num IS NOT NULL
  GROUP BY atleta_id, year, rodada_id
)
SELECT atleta_id, year, rodada_id, round_points,
  CAST(count(*) OVER w AS INT) AS rounds, avg(round_points) OVER w AS form_5
FROM p WINDOW w AS (PARTITION BY atleta_id, year ORDER BY rodada_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""


def _line(x: str, y: str) -> str:
    n = f"regr_count({y}, {x})"
    sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
    slope = f"CASE WHEN {n} >= 2 AND {sxx} <> 0 THEN {sxy} / {sxx} END"
    return (
        f"CAST({n} AS BIGINT) AS n, {slope} AS slope, regr_avgy({y}, {x}) - ({slope}) * regr_avgx({y}, {x}) AS intercept, "
        f"CASE WHEN {n} >= 2 AND {sxx} <> 0 AND {syy} <> 0 THEN {sxy} * {sxy} / ({sxx} * {syy}) END AS r2"
    )


EXPLORATION_REGRESSIONS_SQL = f"""WITH {curated_ctes(EXPLORATION)},
pos(posicao_id) AS (VALUES ('gol'), ('ata'), ('mei'), ('zag'), ('lat'), ('tec')),
grid AS (SELECT pos.posicao_id AS p, c.* EXCLUDE (posicao_id) FROM pos LEFT JOIN curated c ON c.posicao_id = pos.posicao_id)
SELECT 'media_all' AS chart, NULL AS posicao_id, 'preco_inicial' AS x_column, 'media_num' AS y_column,
       {_line('preco_inicial', 'media_num')} FROM curated
UNION ALL
SELECT 'media_gol', 'gol', 'preco_inicial', 'media_num', {_line('preco_inicial', 'media_num')} FROM grid WHERE p = 'gol'
UNION ALL
SELECT 'media_by_position', p, 'preco_inicial', 'media_num', {_line('preco_inicial', 'media_num')} FROM grid GROUP BY p
UNION ALL
SELECT 'points_by_position', p, 'preco_inicial', 'pontos_num', {_line('preco_inicial', 'pontos_num')} FROM grid GROUP BY p
UNION ALL
SELECT 'change_by_position', p, 'pontos_num', 'variacao_num', {_line('pontos_num', 'variacao_num')} FROM grid GROUP BY p"""

REGRESSIONS_BY_SEASON_SQL = f"""WITH {curated_ctes(extra=', r.year')}
SELECT year, posicao_id, {_line('preco_inicial', 'media_num')}
FROM curated WHERE posicao_id IS NOT NULL GROUP BY year, posicao_id"""

_CORR_COLS = ("rodada_id", "media_num", "pontos_num", "preco_inicial")


def _corr_rows(source: str, by: str = "") -> str:
    parts = []
    sel_by = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    for a in _CORR_COLS:
        for b in _CORR_COLS:
            n, sxx, syy, sxy = (f"regr_count({a}, {b})", f"regr_sxx({a}, {b})", f"regr_syy({a}, {b})", f"regr_sxy({a}, {b})")
            ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
            parts.append(f"SELECT {sel_by}'{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r FROM {source}{group}")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = f"WITH {curated_ctes(EXPLORATION)}\n{_corr_rows('curated')}"

CORRELATION_BY_POSITION_SQL = (
    f"WITH {curated_ctes(EXPLORATION)}, cp AS (SELECT * FROM curated WHERE posicao_id IS NOT NULL)\n"
    f"{_corr_rows('cp', 'posicao_id')}"
)
