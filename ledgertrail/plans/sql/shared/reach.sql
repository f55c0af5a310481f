-- Each root with the transfers on its chains.
-- reads: chain
SELECT root, tip AS leg, (min(len(steps)) - 1)::INT AS hops FROM chain GROUP BY ALL
