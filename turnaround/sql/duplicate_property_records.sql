-- standalone
SELECT CAST(propertyid AS VARCHAR) AS property_id,
       CAST(count(*) AS BIGINT) AS record_count,
       CAST(count(DISTINCT (propertyid, propertynumber, propertyshortaddress, suburb, state, postcode, entity, entityd,
                            ownership, ownershipd, housingprogram, housingprogramd, propertytype, propertytyped,
                            propertyprogram, propertyprogramd, propertystartdate, startdate, terminationdate,
                            inactivedate, currentstage, currentstagecode, activecode)) AS BIGINT) AS distinct_record_count,
       CAST(count(*) FILTER (WHERE upper(state) = 'VIC') AS BIGINT) AS in_state_record_count
FROM property_register
GROUP BY propertyid
HAVING count(*) > 1
