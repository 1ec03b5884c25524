"""Market basket analysis in DuckDB SQL, using brute-force enumeration."""

_BASKET_ITEMS = """
members AS (
    SELECT DISTINCT pedido, {0} AS item FROM pedido_itens JOIN skus USING (sku)
    WHERE qtd > 0 AND {0} IS NOT NULL
)"""
_BASKET_COUNT = "(SELECT count(DISTINCT pedido) FROM members)"
_SHARED_BASKETS = f"""{_BASKET_ITEMS.format("produto")},
shared AS (
    SELECT a.item AS produto_a, b.item AS produto_b, count(*) AS pair_orders
    FROM members a JOIN members b USING (pedido) WHERE a.item <> b.item GROUP BY 1, 2
)"""

PRODUCT_PAIRS = f"""
WITH {_SHARED_BASKETS}, singles AS (SELECT item, count(*) AS n FROM members GROUP BY item)
SELECT shared.*, a.n AS orders_a, b.n AS orders_b, pair_orders / a.n AS confidence_ab,
       pair_orders / b.n AS confidence_ba, pair_orders * {_BASKET_COUNT} / (a.n * b.n) AS lift
FROM shared JOIN singles a ON a.item = produto_a JOIN singles b ON b.item = produto_b
WHERE produto_a < produto_b AND pair_orders >= 3
"""

FREQUENT_GROUP_SETS = f"""
WITH RECURSIVE {_BASKET_ITEMS.format("grupo")}, contained(pedido, items) AS (
    SELECT DISTINCT pedido, []::BIGINT[] FROM members
    UNION ALL
    SELECT pedido, list_append(items, item) FROM contained JOIN members USING (pedido)
    WHERE len(items) = 0 OR item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(5, {_BASKET_COUNT} / 500)
)
SELECT array_to_string(items, ',') AS group_set, len(items)::INT AS set_size,
       count(*) AS order_count, count(*) / {_BASKET_COUNT} AS support
FROM contained WHERE len(items) > 0 GROUP BY items
"""

PRODUCT_CENTRALITY = f"""
WITH RECURSIVE {_SHARED_BASKETS}, links AS (
    SELECT produto_a, produto_b, count(DISTINCT produto_a) OVER () AS n,
           pair_orders / sum(pair_orders) OVER (PARTITION BY produto_a) AS share
    FROM shared WHERE pair_orders >= 2
), scores(iteration, produto, neighbours, score) AS (
    SELECT 0, produto_a, count(*), 1 / n FROM links GROUP BY produto_a, n
    UNION ALL
    SELECT iteration + 1, produto_b, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON produto_a = produto
    WHERE iteration < 20 GROUP BY iteration, produto_b, n
)
SELECT produto, neighbours, score FROM scores WHERE iteration = 20
"""
