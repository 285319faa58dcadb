-- Each advisory's newest revision unless it is a withdrawal, with the number of revisions.
SELECT *, count(*) OVER (PARTITION BY vulnerability_id) AS n_revisions
FROM advisories
QUALIFY NOT withdrawn AND row_number() OVER (
    PARTITION BY vulnerability_id ORDER BY modified_at DESC, revision_id DESC) = 1
