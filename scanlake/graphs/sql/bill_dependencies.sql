-- The distinct links of a bill in which one node, the child, depends on another.
WITH nodes AS {{bill_nodes}}
SELECT DISTINCT links.file_name, link.child AS child, link.parent AS parent
FROM (SELECT file_name, unnest(relationships) AS link FROM sboms) links
SEMI JOIN nodes c ON c.file_name = links.file_name AND c.id = link.child
SEMI JOIN nodes p ON p.file_name = links.file_name AND p.id = link.parent
WHERE link.type = 'dependency-of' AND link.child <> link.parent
