SELECT id,
    NOT coalesce(hide_description, false) AS show_description,
    if(disability_exempt, true, p.disabled) AS disabled,
    coalesce(p.disabled, false) <> coalesce(disability_exempt, false) AS flags_differed,
    if(coalesce(bank_token, '') = '', false, bank_connected) AS bank_connected
FROM partners p
