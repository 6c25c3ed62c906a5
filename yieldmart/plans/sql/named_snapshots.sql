-- The stored pool snapshots with their names, which are null behind a dangling id.
SELECT p.*, chain, project_name, symbol
FROM dds_pools AS p
LEFT JOIN dds_chains ON dds_chains.id = chain_id
LEFT JOIN dds_projects ON dds_projects.id = project_id
LEFT JOIN dds_stable_symbols ON dds_stable_symbols.id = symbol_id
