-- uses: stage_stock
SELECT *
FROM stage_stock
WHERE plant IN ('7500', '7501', '7502', '750B', '7510', '7520', '7522', '7530', '7535', '7550', '7555', '7570', '7575')
