-- Each tool call once, with whether it failed and whether it is the latest of its step.
SELECT *, NOT output_existed AND (timed_out OR exit_code IS DISTINCT FROM 0) AS failed,
    row_number() OVER (PARTITION BY repo_name, step_name ORDER BY started_at DESC, call_id DESC) = 1
        AS latest
FROM (SELECT DISTINCT * FROM tool_calls)
