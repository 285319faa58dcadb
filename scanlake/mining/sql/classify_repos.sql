WITH roots AS (
    SELECT repository, list(path) FILTER (path NOT LIKE '%/%') AS names FROM repo_files GROUP BY ALL
), classified AS (
    SELECT repository,
        CASE WHEN list_has_any(names, ['pom.xml', 'build.gradle', 'build.gradle.kts']) THEN 'java'
            WHEN list_has_any(names, ['pyproject.toml', 'requirements.txt', 'Pipfile'])
                OR len(list_filter(names, lambda name: ends_with(name, '.py'))) > 0 THEN 'python'
        END AS language,
        CASE WHEN list_contains(names, 'pom.xml') THEN 'mvn compile -DskipTests -q'
            WHEN list_has_any(names, ['gradlew', 'gradlew.bat'])
                THEN './gradlew compileJava -x test -q'
            WHEN list_has_any(names, ['build.gradle', 'build.gradle.kts'])
                THEN 'gradle compileJava -x test -q'
        END AS build_command
    FROM roots
)
SELECT *, language || '-code-scanning.qls' AS query_suite,
    CASE WHEN language IS NULL THEN 'No supported language detected' END AS skip_reason
FROM classified
