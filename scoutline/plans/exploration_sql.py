"""DuckDB statements that state what the exploration jobs return, written
independently of the Spark code; the tests compare both over the same tables."""

from __future__ import annotations


def nickname_form_sql(x: str) -> str:
    """DuckDB expression for the nickname normal form: accents are stripped one
    Latin character at a time so that other scripts stay unchanged."""
    per_char = (
        f"array_to_string(list_transform(string_split(lower({x}), ''), "
        "lambda ch: CASE WHEN regexp_matches(ch, '^\\p{Latin}') THEN strip_accents(ch) ELSE ch END), '')"
    )
    special = f"translate({per_char}, 'øđðł', 'oddl')"
    for a, b in (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("þ", "th"), (" ", "_")):
        special = f"replace({special}, '{a}', '{b}')"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {special} END"


POSITION_SQL = (
    "CASE posicao_id WHEN 1 THEN 'gol' WHEN 2 THEN 'lat' WHEN 3 THEN 'zag' WHEN 4 THEN 'mei' "
    "WHEN 5 THEN 'ata' WHEN 6 THEN 'tec' ELSE CAST(posicao_id AS VARCHAR) END"
)


def _nan_null(c: str) -> str:
    # Compared as text: DuckDB folds isnan() away when parquet statistics show no NaN.
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {c} END AS {c}"


def curated_ctes(season_filter: str = "TRUE", extra: str = "") -> str:
    """CTEs ``raw``, ``played`` and ``curated`` of the curation rules."""
    return f"""
raw AS (
  SELECT * REPLACE ({_nan_null('pontos_num')}, {_nan_null('preco_num')}, {_nan_null('variacao_num')}, {_nan_null('media_num')})
  FROM player_rounds WHERE {season_filter}
), clubs AS (
  SELECT DISTINCT clube_id FROM raw WHERE year = 2024
), nicks AS (
  SELECT DISTINCT apelido FROM raw WHERE year = 2024
), played AS (
  SELECT {nickname_form_sql('r.apelido')} AS apelido, r.atleta_id, r.rodada_id, r.clube_id,
         {POSITION_SQL} AS posicao_id, r.variacao_num, r.media_num, r.pontos_num,
         r.preco_num - r.variacao_num AS preco_inicial,
         r.pontos_num / nullif(r.preco_num - r.variacao_num, 0) AS benefit_ratio{extra}
  FROM raw r
  WHERE EXISTS (SELECT 1 FROM clubs c WHERE c.clube_id IS NOT DISTINCT FROM r.clube_id)
    AND EXISTS (SELECT 1 FROM nicks n WHERE n.apelido IS NOT DISTINCT FROM r.apelido)
    AND r.entrou_em_campo
), zero AS (
  SELECT apelido, atleta_id, count(*) AS rows FROM played
  WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL
  GROUP BY apelido, atleta_id
  HAVING count(media_num) > 0 AND sum(CAST(media_num AS DECIMAL(38, 12))) = 0
), curated AS (
  SELECT p.* FROM played p
  WHERE NOT EXISTS (SELECT 1 FROM zero z WHERE z.apelido = p.apelido AND z.atleta_id = p.atleta_id)
)"""


EXPLORATION = "year IN (2023, 2024)"

CURATED_ROWS_SQL = f"WITH {curated_ctes()} SELECT * FROM curated"

NICKNAME_FORMS_SQL = f"""
SELECT apelido AS apelido_raw, {nickname_form_sql('apelido')} AS apelido, count(*) AS rows
FROM player_rounds WHERE apelido IS NOT NULL GROUP BY apelido"""

ZERO_MEAN_PLAYERS_SQL = f"WITH {curated_ctes()} SELECT apelido, atleta_id, rows FROM zero"

PLAYER_MEANS_SQL = f"""WITH {curated_ctes()}
SELECT apelido, atleta_id, avg(rodada_id) AS rodada_id, avg(clube_id) AS clube_id,
       avg(variacao_num) AS variacao_num, avg(media_num) AS media_num, avg(pontos_num) AS pontos_num,
       avg(preco_inicial) AS preco_inicial, avg(benefit_ratio) AS benefit_ratio
FROM played WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL GROUP BY apelido, atleta_id"""

CURATION_FUNNEL_SQL = f"""WITH {curated_ctes()},
flags AS (
  SELECT EXISTS (SELECT 1 FROM clubs c WHERE c.clube_id IS NOT DISTINCT FROM r.clube_id) AS club_ok,
         EXISTS (SELECT 1 FROM nicks n WHERE n.apelido IS NOT DISTINCT FROM r.apelido) AS nick_ok,
         coalesce(r.entrou_em_campo, false) AS play_ok
  FROM raw r
)
SELECT 'raw' AS stage, count(*)::BIGINT AS rows FROM flags
UNION ALL SELECT 'club_current', count(*) FILTER (WHERE club_ok) FROM flags
UNION ALL SELECT 'nickname_current', count(*) FILTER (WHERE club_ok AND nick_ok) FROM flags
UNION ALL SELECT 'played', count(*) FILTER (WHERE club_ok AND nick_ok AND play_ok) FROM flags
UNION ALL SELECT 'curated', count(*) FROM curated
UNION ALL SELECT 'null_ratio', count(*) FILTER (WHERE benefit_ratio IS NULL) FROM curated
UNION ALL SELECT 'nicknames', count(DISTINCT apelido) FROM curated"""

CURATION_REJECTS_SQL = f"""WITH {curated_ctes()}
SELECT r0.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM clubs c WHERE c.clube_id IS NOT DISTINCT FROM r0.clube_id) THEN 'former_club'
    WHEN NOT EXISTS (SELECT 1 FROM nicks n WHERE n.apelido IS NOT DISTINCT FROM r0.apelido) THEN 'former_nickname'
    WHEN NOT coalesce(r0.entrou_em_campo, false) THEN 'not_played'
    ELSE 'zero_mean' END AS reason
FROM player_rounds r0
WHERE NOT EXISTS (SELECT 1 FROM clubs c WHERE c.clube_id IS NOT DISTINCT FROM r0.clube_id)
   OR NOT EXISTS (SELECT 1 FROM nicks n WHERE n.apelido IS NOT DISTINCT FROM r0.apelido)
   OR NOT coalesce(r0.entrou_em_campo, false)
   OR EXISTS (SELECT 1 FROM zero z WHERE z.apelido = {nickname_form_sql('r0.apelido')}
              AND z.atleta_id = r0.atleta_id)"""

NAMESAKE_NICKNAMES_SQL = f"""
SELECT {nickname_form_sql('apelido')} AS apelido, count(DISTINCT atleta_id) AS players,
       count(*) AS rows, count(DISTINCT apelido) AS spellings
FROM player_rounds WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT atleta_id) >= 2"""

RENAMED_PLAYERS_SQL = f"""
SELECT atleta_id, list_sort(list(DISTINCT apelido)) AS spellings,
       count(DISTINCT {nickname_form_sql('apelido')}) AS forms,
       min(year) AS first_year, max(year) AS last_year
FROM player_rounds WHERE apelido IS NOT NULL AND atleta_id IS NOT NULL
GROUP BY atleta_id HAVING count(DISTINCT apelido) >= 2"""

VALUE_LEADERBOARD_SQL = f"""WITH {curated_ctes(EXPLORATION)}
SELECT apelido, avg(benefit_ratio) AS benefit_ratio, CAST(avg(CAST(pontos_num AS DECIMAL(20, 10))) AS DOUBLE) AS pontos_num
FROM curated WHERE apelido IS NOT NULL GROUP BY apelido HAVING count(*) > 15
ORDER BY benefit_ratio DESC NULLS LAST, apelido LIMIT 20"""

LEADERBOARD_LABELS_SQL = f"""WITH board AS ({VALUE_LEADERBOARD_SQL})
SELECT apelido, CASE WHEN pontos_num IS NULL THEN NULL ELSE printf('%.2f', pontos_num) END AS label FROM board"""

VALUE_LEADERBOARD_BY_POSITION_SQL = f"""WITH {curated_ctes(EXPLORATION)},
g AS (
  SELECT posicao_id, apelido, avg(benefit_ratio) AS benefit_ratio, avg(pontos_num) AS pontos_num
  FROM curated WHERE apelido IS NOT NULL AND posicao_id IS NOT NULL
  GROUP BY posicao_id, apelido HAVING count(*) > 15
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY posicao_id ORDER BY benefit_ratio DESC NULLS LAST, apelido) AS INT) AS rank
  FROM g
)
SELECT * FROM r WHERE rank <= 20"""

VALUE_LEADERBOARD_BY_SEASON_SQL = f"""WITH {curated_ctes(extra=', r.year')},
g AS (
  SELECT year, apelido, avg(benefit_ratio) AS benefit_ratio, avg(pontos_num) AS pontos_num
  FROM curated WHERE apelido IS NOT NULL GROUP BY year, apelido HAVING count(*) > 15
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY benefit_ratio DESC NULLS LAST, apelido) AS INT) AS rank
  FROM g
)
SELECT * FROM r WHERE rank <= 20"""

CLUB_VALUE_LEADERBOARD_SQL = f"""WITH {curated_ctes(extra=', r.year')},
g AS (
  SELECT clube_id, count(*) AS rows, count(DISTINCT atleta_id) AS players,
         avg(benefit_ratio) AS benefit_ratio, avg(pontos_num) AS pontos_num
  FROM curated WHERE year = 2024 GROUP BY clube_id
)
SELECT g.clube_id, d.nome, g.rows, g.players, g.benefit_ratio, g.pontos_num,
       CAST(row_number() OVER (ORDER BY g.benefit_ratio DESC NULLS LAST, g.clube_id ASC NULLS LAST) AS INT) AS rank
FROM g LEFT JOIN club_directory d ON d.clube_id = g.clube_id"""

BENEFIT_RATIO_HISTOGRAM_SQL = f"""WITH {curated_ctes(EXPLORATION)}
SELECT 0.25 * floor(benefit_ratio / 0.25) AS bin_low, count(*) AS rows FROM curated GROUP BY 1"""

PROFILE_CURATED_SQL = f"""WITH {curated_ctes(EXPLORATION)}
SELECT * FROM (VALUES
  (1, 'apelido', 'string', (SELECT count(apelido) FROM curated)),
  (2, 'atleta_id', 'bigint', (SELECT count(atleta_id) FROM curated)),
  (3, 'rodada_id', 'int', (SELECT count(rodada_id) FROM curated)),
  (4, 'clube_id', 'int', (SELECT count(clube_id) FROM curated)),
  (5, 'posicao_id', 'string', (SELECT count(posicao_id) FROM curated)),
  (6, 'variacao_num', 'double', (SELECT count(variacao_num) FROM curated)),
  (7, 'media_num', 'double', (SELECT count(media_num) FROM curated)),
  (8, 'pontos_num', 'double', (SELECT count(pontos_num) FROM curated)),
  (9, 'preco_inicial', 'double', (SELECT count(preco_inicial) FROM curated)),
  (10, 'benefit_ratio', 'double', (SELECT count(benefit_ratio) FROM curated))
) t(position, "column", type, non_null), (SELECT count(*) AS rows FROM curated)"""

PLAYER_VALUE_TREND_SQL = f"""WITH {curated_ctes(extra=', r.year')},
g AS (
  SELECT year, apelido,
         count(*) FILTER (WHERE rodada_id <= 19) AS rows_first,
         avg(benefit_ratio) FILTER (WHERE rodada_id <= 19) AS ratio_first,
         count(*) FILTER (WHERE rodada_id > 19) AS rows_second,
         avg(benefit_ratio) FILTER (WHERE rodada_id > 19) AS ratio_second
  FROM curated WHERE apelido IS NOT NULL AND rodada_id IS NOT NULL GROUP BY year, apelido
)
SELECT *, ratio_second - ratio_first AS change FROM g WHERE rows_first > 0 AND rows_second > 0"""
