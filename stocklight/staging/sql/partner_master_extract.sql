-- uses: partner_records
SELECT frame_name, record ->> code_field AS code, record ->> name_field AS name
FROM partner_records
JOIN (VALUES ('A_CompanyCode', 'Company', 'CompanyCode', 'CompanyCodeName'),
             ('A_BusinessPartner', 'BusinessPartner', 'BusinessPartner', 'BusinessPartnerFullName'),
             ('A_Customer', 'Customer', 'Customer', 'CustomerName')
     ) AS frames(entity, frame_name, code_field, name_field) USING (entity)
