-- The portal orders with their lower-cased name split in two.
-- uses: filled_orders
SELECT
    * EXCLUDE (name),
    lower(if(contains(name, ', '), left(name, strpos(name, ', ') - 1), name)) AS last_name,
    lower(if(contains(name, ', '), substr(name, strpos(name, ', ') + 2), NULL)) AS first_name
FROM filled_orders
