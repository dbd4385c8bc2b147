-- Server-side conversion events with hashed identity fields.
WITH c AS (SELECT DISTINCT * FROM ad_conversions)
SELECT event_id, event_name, to_timestamp(event_time)::TIMESTAMP AS event_at, coalesce(action_source, 'website') AS action_source,
       CASE WHEN user_data.email IS NULL OR user_data.email = '' THEN NULL ELSE sha256(lower(regexp_replace(user_data.email, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) END AS em,
       CASE WHEN user_data.phone IS NULL OR user_data.phone = '' THEN NULL ELSE sha256(lower(regexp_replace(user_data.phone, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) END AS ph,
       CASE WHEN user_data.first_name IS NULL OR user_data.first_name = '' THEN NULL ELSE sha256(lower(regexp_replace(user_data.first_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) END AS fn,
       CASE WHEN user_data.last_name IS NULL OR user_data.last_name = '' THEN NULL ELSE sha256(lower(regexp_replace(user_data.last_name, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) END AS ln,
       CASE WHEN custom_data."value" <> 0 THEN custom_data."value" END AS value,
       CASE WHEN custom_data."value" <> 0 THEN coalesce(custom_data.currency, 'USD') END AS currency
FROM c
