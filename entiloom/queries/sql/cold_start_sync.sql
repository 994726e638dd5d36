SELECT canonical_name,
       arg_max(source_ref, source_ref::BIGINT) AS source_ref,
       arg_max(context, source_ref::BIGINT) AS context,
       1::BIGINT AS created_entries, count(*) - 1 AS updated_entries
FROM ${map_customer_documents}
GROUP BY canonical_name
