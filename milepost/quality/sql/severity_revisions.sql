SELECT
    first_severity, final_severity, count(*) AS reports,
    count(*) / sum(count(*)) OVER (PARTITION BY first_severity) AS share_of_first
FROM (
    SELECT arg_min(severity, version_no) AS first_severity, arg_max(severity, version_no) AS final_severity
    FROM ${plans/severity_history}
    GROUP BY id
)
GROUP BY first_severity, final_severity
