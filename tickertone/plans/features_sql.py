"""Expected-result SQL (DuckDB dialect) for the feature jobs, used by the tests."""

from tickertone.plans.sentiment_sql import DAILY_CLOSES, HISTORICAL_INDEX

SCALED = f"""WITH {HISTORICAL_INDEX}, {DAILY_CLOSES},
facts AS (SELECT i.ticker, i.day, c.close, i.sentiment_index
          FROM idx i JOIN closes c USING (ticker, day)),
b AS (SELECT ticker, min(close) AS cmin, max(close) AS cmax,
             min(sentiment_index) AS smin, max(sentiment_index) AS smax FROM facts GROUP BY ticker),
scaled AS (SELECT f.ticker, f.day,
                  CASE WHEN cmax = cmin THEN 0.0 ELSE (close - cmin) / (cmax - cmin) END AS close_scaled,
                  CASE WHEN smax = smin THEN 0.0
                       ELSE (sentiment_index - smin) / (smax - smin) END AS sentiment_scaled,
                  cmin AS close_min, cmax AS close_max
           FROM facts f JOIN b USING (ticker)),
feats AS (SELECT *, [sentiment_scaled, close_scaled] AS features FROM scaled),
win AS (SELECT ticker, day, close_scaled AS y,
               list(features) OVER (PARTITION BY ticker ORDER BY day
                                    ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
        FROM feats)"""

MINMAX_SCALE_SQL = f"{SCALED} SELECT * FROM scaled"

UNSCALE_CLOSE_SQL = f"{SCALED} SELECT ticker, day, close_scaled * (close_max - close_min) + close_min AS close FROM scaled"

ASSEMBLE_FEATURES_SQL = f"{SCALED} SELECT ticker, day, features FROM feats"

TRAINING_WINDOWS_SQL = f"{SCALED} SELECT ticker, day, x, y FROM win WHERE len(x) = 30"

INFERENCE_WINDOWS_SQL = f"{SCALED} SELECT ticker, day, x FROM win WHERE len(x) = 30"

CHRONOLOGICAL_SPLIT_SQL = f"""{SCALED}
SELECT ticker, day,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY day)
                 <= floor(0.8 * count(*) OVER (PARTITION BY ticker)) THEN 'train' ELSE 'test' END AS split
FROM win WHERE len(x) = 30"""

LATEST_WINDOW_SQL = f"""{SCALED},
last AS (SELECT ticker, day,
                list(features) OVER (PARTITION BY ticker ORDER BY day
                                     ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS x,
                row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS newest
         FROM feats)
SELECT ticker, day, x FROM last WHERE newest = 1 AND len(x) = 30"""
