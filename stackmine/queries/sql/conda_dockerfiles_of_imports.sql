-- Each project's Dockerfile or error, with conda as a further system and py3 as a further language.
WITH systems(system, install, setup, trusted) AS (
    VALUES ('apt', ['apt-get', 'install', '-y'], ['apt-get', 'update'], true),
           ('conda', ['conda', 'install', '-y'], ['conda', 'update', '-y', 'conda'], true),
           ('pip', ['pip', 'install'], NULL, false)
), languages(lang, image, run_command) AS (
    VALUES ('py3', 'python:3.13', 'python3'), ('python', 'python:2.7.13', 'python')
), plans AS (
    SELECT project_id, bool_or(system IS NULL) AS needs_other_system, list_sort(list_distinct(list(setup))) AS setups,
           list(install || [coalesce(registry_name, package[2])] ORDER BY step)
               FILTER (trusted OR registry_name IS NOT NULL) AS installs
    FROM walks_of_imports LEFT JOIN systems ON system = package[1]
    GROUP BY project_id
), answers AS (
    SELECT project_id, image, run_command, coalesce(setups, []) AS setups, coalesce(installs, []) AS installs,
           CASE WHEN error <> 'language' OR image IS NULL THEN error WHEN needs_other_system THEN 'system' END AS error,
           rtrim(project_path, '/') AS src, '/' || split_part(src, '/', -1) AS dst,
           [word FOR word IN cmd IF word IS NOT NULL] AS given
    FROM validate_requests LEFT JOIN languages USING (lang) JOIN projects USING (project_id)
    LEFT JOIN plans USING (project_id)
)
SELECT project_id, error, if(error IS NULL, len(installs), NULL) AS n_packages,
       if(error IS NULL, array_to_string(
           ['FROM ' || image, concat_ws(' ', 'COPY', src, dst)]
           || ['RUN ' || to_json(step) FOR step IN setups || installs]
           || ['CMD ' || to_json(if(len(given) > 0, given, [run_command, dst])), ''], chr(10)), NULL) AS dockerfile
FROM answers
