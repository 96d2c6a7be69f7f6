-- For the nodes of `links`, which hold both directions and a loop for each node, the smallest one in reach.
WITH RECURSIVE smallest (node, component) USING KEY (node) AS (
    SELECT one, min(other) FROM links GROUP BY one
    UNION ALL
    SELECT links.other, min(changed.component)
    FROM smallest AS changed
    JOIN links ON links.one = changed.node
    JOIN recurring.smallest AS known ON known.node = links.other
    WHERE changed.component < known.component
    GROUP BY links.other
)
SELECT * FROM smallest
