SELECT * FROM ${leads_by_area} WHERE country IN ('US', 'CN', 'JP', 'KR', 'DE', 'GB', 'FR', 'TW')
