-- uses: current_companies
SELECT company, month, row_id, razao_social, capital_social, porte AS porte_empresa_txt FROM current_companies
