WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
located AS (
    SELECT page_id,
        split_part(split_part(if(contains(url, '://'), url[instr(url, '://') + 3:], ''), '#', 1), '?', 1) AS place
    FROM pages),
parts AS (
    SELECT page_id,
        translate(split_part(place, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        place[length(split_part(place, '/', 1)) + 1:] AS path
    FROM located)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
