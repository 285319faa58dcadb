WITH flows AS (
    SELECT repository, rule_id, list_transform(json_extract(thread, '$.locations[*]'),
        lambda step: json_extract(step, '$.location.physicalLocation')) AS places
    FROM (
        SELECT *, unnest(json_extract(result, '$.codeFlows[*].threadFlows[*]')) AS thread
        FROM {{log_results}}
    )
)
SELECT repository, rule_id, (places[1] ->> '$.artifactLocation.uri') AS source_uri,
    lines[1] AS source_line,
    (places[-1] ->> '$.artifactLocation.uri') AS sink_uri,
    lines[-1] AS sink_line, len(places) AS n_steps,
    len(list_distinct(list_transform(places, lambda p: (p ->> '$.artifactLocation.uri'))))
        AS n_files
FROM (
    SELECT *, list_transform(
        list_transform(places, lambda place: json_extract(place, '$.region.startLine')),
        lambda number: {{json_integer}}) AS lines
    FROM flows
)
WHERE len(places) > 0
