-- Curated table: one current row per photo with every manifest column.
LATEST_MANIFEST
