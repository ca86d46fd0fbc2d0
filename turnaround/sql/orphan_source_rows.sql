-- standalone
SELECT 'tenancy' AS source, CAST(tenancyid AS VARCHAR) AS record_id, CAST(propid AS VARCHAR) AS property_id
FROM tenancy_register WHERE propid IS NULL OR propid NOT IN (SELECT propertyid FROM property_register)
UNION ALL
SELECT 'void', CAST(void_id AS VARCHAR), CAST(prop_id AS VARCHAR)
FROM void_register WHERE prop_id IS NULL OR prop_id NOT IN (SELECT propertyid FROM property_register)
UNION ALL
SELECT 'keys', CAST(key_id AS VARCHAR), CAST(parent_engagement_id AS VARCHAR)
FROM key_register WHERE parent_engagement_id IS NULL OR parent_engagement_id NOT IN (SELECT propertyid FROM property_register)
