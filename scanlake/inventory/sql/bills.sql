-- The saved bills of materials with the repository of each.
SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS repository FROM sboms
